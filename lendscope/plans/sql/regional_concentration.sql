-- Each customer region's share of approved amount at the newest month-end.
WITH lm AS (
  SELECT * FROM loan_months
  WHERE id_fecha = (SELECT max(id_fecha) FROM loan_months)
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), cust AS (
  SELECT id_cliente, region FROM customer_profiles
  QUALIFY row_number() OVER (PARTITION BY id_cliente
                             ORDER BY fecha_observacion DESC NULLS LAST, fecha_actualizacion DESC NULLS LAST) = 1
), by_region AS (
  SELECT c.region, sum(lm.monto_original) AS amt
  FROM lm LEFT JOIN cust c USING (id_cliente)
  GROUP BY c.region
)
SELECT region, round_even(100.0 * CAST(amt AS DOUBLE) / nullif(CAST(sum(amt) OVER () AS DOUBLE), 0), 2) AS concentracion_pct
FROM by_region
QUALIFY region IS NOT NULL
