-- Scale of the stored snapshot risk scores and the range check it selects.
WITH a AS (
  SELECT min(risk_score) AS mn, max(risk_score) AS mx,
         count(*) FILTER (WHERE risk_score IS NOT NULL AND NOT (risk_score BETWEEN 250 AND 900)) AS outside
  FROM snapshot_feed
)
SELECT CAST(mn AS DOUBLE) AS min_score, CAST(mx AS DOUBLE) AS max_score,
       CASE WHEN mx <= 150 THEN 0.0 WHEN mx IS NOT NULL AND outside = 0 THEN 250.0 END AS range_low,
       CASE WHEN mx <= 150 THEN 150.0 WHEN mx IS NOT NULL AND outside = 0 THEN 900.0 END AS range_high
FROM a
