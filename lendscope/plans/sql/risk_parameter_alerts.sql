-- Monthly alerts on LGD, recoveries, line utilisation and conversion factors.
WITH current_rows AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha ORDER BY fecha_actualizacion DESC, id_prestamo DESC) = 1
), book AS (
  SELECT * FROM current_rows WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
), lines AS (
  SELECT * FROM credit_line_months UNION ALL SELECT * FROM defaulted_line_months
), cases AS (
  SELECT d.month_end AS month, d.credit_line_type AS kind, d.ead_at_default AS ead, s.credit_limit AS lim, s.current_balance AS bal,
         CASE WHEN d.credit_line_type = 'TARJETA' THEN 0.75 ELSE 0.50 END AS typical
  FROM lines d JOIN lines s ON s.line_id = d.line_id AND date_diff('month', s.month_end, d.month_end) = 12
  WHERE d.defaulted = 1 AND d.ead_at_default IS NOT NULL
), levels AS (
  SELECT 'lgd_increase' AS alert_type, CAST(strptime(CAST(id_fecha AS VARCHAR), '%Y%m%d') AS DATE) AS month, avg(CAST(perdida_dado_default AS DOUBLE)) AS level
  FROM book GROUP BY id_fecha
  UNION ALL SELECT 'recovery_decrease', closed_month, sum(recovered_amount) / nullif(sum(exposure_at_default), 0) FROM loan_workouts GROUP BY closed_month
  UNION ALL SELECT 'utilisation_increase', month_end, avg(utilization_rate) FROM credit_line_months GROUP BY month_end
), changes AS (
  SELECT *, lag(level) OVER (PARTITION BY alert_type ORDER BY month) AS before FROM levels WHERE level IS NOT NULL
), alerts AS (
  SELECT month, alert_type, NULL AS subject, 100.0 * (level - before) / nullif(before, 0) AS value,
         CASE alert_type WHEN 'lgd_increase' THEN 5.0 ELSE 10.0 END AS limit_value
  FROM changes
)
SELECT * FROM alerts WHERE CASE alert_type WHEN 'recovery_decrease' THEN value < -10 ELSE value > limit_value END
UNION ALL
SELECT month, 'ccf_deviation', kind, value, 5.0 FROM (
  SELECT month, kind, 100.0 * (sum(ead - bal) / sum(lim - bal) - min(typical)) / min(typical) AS value FROM cases WHERE bal < lim GROUP BY month, kind)
WHERE abs(value) > 5
