-- Log loss of scores clipped to [1e-15, 1 - 1e-15] per model, month and split.
WITH s AS (
  SELECT model_name, score_month, split, score, target FROM model_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND target IS NOT NULL
)
SELECT model_name, score_month, split, count(*) AS rows,
       -avg(target * ln(least(greatest(score, 1e-15), 1 - 1e-15))
            + (1 - target) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15))) AS log_loss
FROM s GROUP BY ALL
