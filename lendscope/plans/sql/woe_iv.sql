-- Weight of evidence per score-decile bin and information value per model, month and split.
WITH s AS (
  SELECT model_name, score_month, split, score, target FROM model_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND target IS NOT NULL
)
, e AS (
  SELECT model_name, score_month, split,
         list_sort(list_distinct(quantile_cont(score, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
  FROM s GROUP BY ALL
), b AS (
  SELECT s.*, CAST(len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < s.score)) AS INTEGER) AS bin
  FROM s JOIN e USING (model_name, score_month, split)
), g AS (
  SELECT model_name, score_month, split, bin, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS defaults
  FROM b GROUP BY ALL
), w AS (
  SELECT *, coalesce((rows - defaults) / nullif(sum(rows - defaults) OVER p, 0), 0.0) AS gs,
         coalesce(defaults / nullif(sum(defaults) OVER p, 0), 0.0) AS bs
  FROM g WINDOW p AS (PARTITION BY model_name, score_month, split)
)
SELECT model_name, score_month, split, bin, rows, defaults, ln((gs + 1e-6) / (bs + 1e-6)) AS woe,
       sum((gs - bs) * ln((gs + 1e-6) / (bs + 1e-6))) OVER (PARTITION BY model_name, score_month, split) AS iv
FROM w
