-- Population stability of each model's latest scores against its earliest, with a drift flag.
WITH s AS (SELECT model_name, score_month, score FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)),
p AS (SELECT model_name, min(score_month) AS baseline_month, max(score_month) AS current_month FROM s GROUP BY model_name),
e AS (
  SELECT s.model_name,
         list_sort(list_distinct(quantile_cont(score, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
  FROM s JOIN p ON s.model_name = p.model_name AND s.score_month = p.baseline_month GROUP BY s.model_name
), binned AS (
  SELECT s.model_name, s.score_month, CAST(len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < s.score)) AS INTEGER) AS bin
  FROM s JOIN e USING (model_name)
), grid AS (
  SELECT e.model_name, m.score_month, CAST(unnest(range(0, greatest(len(e.edges) - 1, 1))) AS INTEGER) AS bin,
         greatest(len(e.edges) - 1, 1) AS bins
  FROM e JOIN (SELECT DISTINCT model_name, score_month FROM s) m USING (model_name)
), counts AS (SELECT model_name, score_month, bin, count(*) AS n FROM binned GROUP BY ALL),
base AS (SELECT c.model_name, c.bin, c.n FROM counts c JOIN p ON c.model_name = p.model_name AND c.score_month = p.baseline_month),
psi AS (
  SELECT g.model_name, g.score_month, any_value(g.bins) AS bins,
         sum((a - e) * ln(a / e)) AS psi
  FROM (
    SELECT g.*, greatest(coalesce(b.n, 0) / sum(coalesce(b.n, 0)) OVER w, 1e-6) AS e,
           greatest(coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER w, 1e-6) AS a
    FROM grid g LEFT JOIN base b USING (model_name, bin) LEFT JOIN counts c USING (model_name, score_month, bin)
    WINDOW w AS (PARTITION BY g.model_name, g.score_month)
  ) g GROUP BY g.model_name, g.score_month
)
SELECT p.model_name, p.baseline_month, p.current_month, CAST(psi.bins AS INTEGER) AS bins, psi.psi, psi.psi > 0.1 AS drift
FROM p JOIN psi ON psi.model_name = p.model_name AND psi.score_month = p.current_month
