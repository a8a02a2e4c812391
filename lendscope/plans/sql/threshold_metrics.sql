-- Confusion counts, precision, recall, F1 and accuracy at score > 0.5 per model, month and split.
WITH s AS (
  SELECT model_name, score_month, split, score, target FROM model_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND target IS NOT NULL
)
, c AS (
  SELECT model_name, score_month, split, count(*) AS rows,
         count(*) FILTER (WHERE score > 0.5 AND target = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND target <> 1) AS fp,
         count(*) FILTER (WHERE score <= 0.5 AND target = 1) AS fn, count(*) FILTER (WHERE score <= 0.5 AND target <> 1) AS tn
  FROM s GROUP BY ALL
), p AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM c
)
SELECT model_name, score_month, split, rows, tp, fp, fn, tn, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1, (tp + tn) / rows AS accuracy
FROM p
