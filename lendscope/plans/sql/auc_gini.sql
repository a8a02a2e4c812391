-- Exact ROC AUC (ties count half) and Gini per model, month and split.
WITH s AS (
  SELECT model_name, score_month, split, score, target FROM model_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND target IS NOT NULL
)
, v AS (
  SELECT model_name, score_month, split, score AS value,
         count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target <> 1) AS neg
  FROM s GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER g AS tp, sum(neg) OVER g AS tn
  FROM v
  WINDOW w AS (PARTITION BY model_name, score_month, split ORDER BY value
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY model_name, score_month, split)
), r AS (
  SELECT model_name, score_month, split, any_value(tp) AS positives, any_value(tn) AS negatives,
         sum(pos * (cum_neg - 0.5 * neg)) AS pairs,
         max(CASE WHEN tp > 0 AND tn > 0 THEN abs(cum_pos / tp - cum_neg / tn) END) AS ks
  FROM cum GROUP BY ALL
)
SELECT model_name, score_month, split, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN pairs / (positives * negatives) END AS auc,
       CASE WHEN positives > 0 AND negatives > 0 THEN 2 * pairs / (positives * negatives) - 1 END AS gini
FROM r
