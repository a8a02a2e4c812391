-- Share of loans more than 30 days late per risk category at the newest month-end.
WITH lm AS (
  SELECT * FROM loan_months
  WHERE id_fecha = (SELECT max(id_fecha) FROM loan_months)
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
)
SELECT p.categoria_riesgo,
       round_even(100.0 * count(*) FILTER (WHERE lm.dias_mora > 30) / count(*), 2) AS indice_mora_pct
FROM lm JOIN credit_products p USING (id_producto)
WHERE p.categoria_riesgo IS NOT NULL
GROUP BY p.categoria_riesgo
