-- Conversion factors against realised exposure over the 12 months to each quarter-end.
WITH lines AS (
  SELECT * FROM credit_line_months UNION ALL SELECT * FROM defaulted_line_months
), cases AS (
  SELECT d.month_end AS month, d.credit_line_type AS kind, d.ead_at_default AS ead, s.credit_limit AS lim, s.current_balance AS bal,
         CASE WHEN d.credit_line_type = 'TARJETA' THEN 0.75 ELSE 0.50 END AS typical
  FROM lines d JOIN lines s ON s.line_id = d.line_id AND date_diff('month', s.month_end, d.month_end) = 12
  WHERE d.defaulted = 1 AND d.ead_at_default IS NOT NULL
), usable AS (
  SELECT month, least(greatest(ead / lim, 0), 1.5) AS realised, least(greatest((bal + typical * greatest(lim - bal, 0)) / lim, 0), 1.5) AS typical,
         least(greatest((bal + 0.20 * greatest(lim - bal, 0)) / lim, 0), 1.5) AS regulatory
  FROM cases WHERE bal IS NOT NULL AND lim > 0
), windows AS (
  SELECT DISTINCT month_end AS q FROM lines WHERE month(month_end) % 3 = 0
), history AS (
  SELECT q, avg(realised) AS v FROM windows JOIN usable ON date_diff('month', month, q) >= 12 GROUP BY q
)
SELECT w.q AS window_end, count(*) AS lines, avg(realised) AS mean_realised, sqrt(avg(pow(typical - realised, 2))) AS rmse_typical,
       sqrt(avg(pow(regulatory - realised, 2))) AS rmse_regulatory, sqrt(avg(pow(v - realised, 2))) AS rmse_historical, count(*) >= 1000 AS sufficient
FROM windows w JOIN usable u ON date_diff('month', u.month, w.q) BETWEEN 0 AND 11 LEFT JOIN history h ON h.q = w.q
GROUP BY w.q
