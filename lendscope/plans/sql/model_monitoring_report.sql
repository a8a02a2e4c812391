-- Monthly monitoring of each model on its test split: validity, discrimination, calibration, IV and drift.
WITH t AS (SELECT * FROM model_scores WHERE split = 'test'),
valid AS (
  SELECT model_name, score_month,
         count(*) FILTER (WHERE score IS NOT NULL AND (isnan(score) OR score < 0 OR score > 1)) AS out_of_range,
         coalesce(min(CASE WHEN NOT isnan(score) THEN score END) = max(CASE WHEN NOT isnan(score) THEN score END), false)
           AS all_equal
  FROM t GROUP BY ALL
), s AS (
  SELECT model_name, score_month, score, target FROM t
  WHERE score IS NOT NULL AND NOT isnan(score) AND target IS NOT NULL
), v AS (
  SELECT model_name, score_month, score AS value,
         count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target <> 1) AS neg
  FROM s GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg, sum(pos) OVER g AS tp, sum(neg) OVER g AS tn
  FROM v
  WINDOW w AS (PARTITION BY model_name, score_month ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY model_name, score_month)
), r AS (
  SELECT model_name, score_month,
         CASE WHEN any_value(tp) > 0 AND any_value(tn) > 0
              THEN sum(pos * (cum_neg - 0.5 * neg)) / (any_value(tp) * any_value(tn)) END AS auc,
         max(CASE WHEN tp > 0 AND tn > 0 THEN abs(cum_pos / tp - cum_neg / tn) END) AS ks
  FROM cum GROUP BY ALL
), brier AS (SELECT model_name, score_month, avg(pow(score - target, 2)) AS brier FROM s GROUP BY ALL),
e10 AS (
  SELECT model_name, score_month,
         list_sort(list_distinct(quantile_cont(score, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
  FROM s GROUP BY ALL
), wb AS (
  SELECT s.model_name, s.score_month, s.target,
         CAST(len(list_filter(e10.edges[2:len(e10.edges) - 1], lambda x: x < s.score)) AS INTEGER) AS bin
  FROM s JOIN e10 USING (model_name, score_month)
), wg AS (
  SELECT model_name, score_month, bin, count(*) - count(*) FILTER (WHERE target = 1) AS goods,
         count(*) FILTER (WHERE target = 1) AS bads
  FROM wb GROUP BY ALL
), ws AS (
  SELECT *, coalesce(goods / nullif(sum(goods) OVER p, 0), 0.0) AS gs, coalesce(bads / nullif(sum(bads) OVER p, 0), 0.0) AS bs
  FROM wg WINDOW p AS (PARTITION BY model_name, score_month)
), iv AS (
  SELECT model_name, score_month, sum((gs - bs) * ln((gs + 1e-6) / (bs + 1e-6))) AS iv FROM ws GROUP BY ALL
), allscores AS (SELECT model_name, score_month, score FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)),
p AS (SELECT model_name, min(score_month) AS baseline_month, max(score_month) AS current_month FROM allscores GROUP BY model_name),
e AS (
  SELECT s.model_name,
         list_sort(list_distinct(quantile_cont(score, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
  FROM allscores s JOIN p ON s.model_name = p.model_name AND s.score_month = p.baseline_month GROUP BY s.model_name
), binned AS (
  SELECT s.model_name, s.score_month, CAST(len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < s.score)) AS INTEGER) AS bin
  FROM allscores s JOIN e USING (model_name)
), grid AS (
  SELECT e.model_name, m.score_month, CAST(unnest(range(0, greatest(len(e.edges) - 1, 1))) AS INTEGER) AS bin,
         greatest(len(e.edges) - 1, 1) AS bins
  FROM e JOIN (SELECT DISTINCT model_name, score_month FROM allscores) m USING (model_name)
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
SELECT valid.model_name, valid.score_month, valid.out_of_range, valid.all_equal, r.auc, 2 * r.auc - 1 AS gini, r.ks,
       brier.brier, iv.iv, coalesce(psi.psi, 0.0) AS psi,
       coalesce(psi.psi, 0.0) > 0.1 OR coalesce(r.auc < 0.6, false) AS alert
FROM valid LEFT JOIN r USING (model_name, score_month) LEFT JOIN brier USING (model_name, score_month)
LEFT JOIN iv USING (model_name, score_month) LEFT JOIN psi USING (model_name, score_month)
