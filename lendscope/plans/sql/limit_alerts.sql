-- Monthly breaches of region (5%) and product (15%) balance shares, coverage below 95% and default-rate jumps over 10%.
WITH lm AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), book AS (SELECT * FROM lm WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')),
cust AS (
  SELECT id_cliente, region FROM customer_profiles
  QUALIFY row_number() OVER (PARTITION BY id_cliente
                             ORDER BY fecha_observacion DESC NULLS LAST, fecha_actualizacion DESC NULLS LAST) = 1
), reg AS (
  SELECT b.id_fecha, c.region AS subject, CAST(sum(b.saldo_pendiente) AS DOUBLE) AS bal
  FROM book b LEFT JOIN cust c USING (id_cliente) GROUP BY ALL
), prod AS (
  SELECT b.id_fecha, p.codigo_producto AS subject, CAST(sum(b.saldo_pendiente) AS DOUBLE) AS bal
  FROM book b LEFT JOIN credit_products p USING (id_producto) GROUP BY ALL
), shares AS (
  SELECT 'region_concentration' AS alert_type, id_fecha, subject,
         100.0 * bal / nullif(sum(bal) OVER (PARTITION BY id_fecha), 0) AS value, 5.0 AS limit_value FROM reg
  UNION ALL
  SELECT 'product_concentration', id_fecha, subject,
         100.0 * bal / nullif(sum(bal) OVER (PARTITION BY id_fecha), 0), 15.0 FROM prod
), monthly AS (
  SELECT id_fecha,
         100.0 * CAST(sum(provision_constituida) AS DOUBLE) / nullif(CAST(sum(perdida_esperada) AS DOUBLE), 0) AS coverage,
         count(*) FILTER (WHERE en_default) / count(*) AS rate
  FROM book GROUP BY id_fecha
), changes AS (
  SELECT id_fecha, coverage,
         100.0 * (rate - lag(rate) OVER (ORDER BY id_fecha)) / nullif(lag(rate) OVER (ORDER BY id_fecha), 0) AS change
  FROM monthly
)
SELECT id_fecha, alert_type, subject, value, limit_value FROM shares WHERE value > limit_value
UNION ALL SELECT id_fecha, 'coverage', NULL, coverage, 95.0 FROM changes WHERE coverage < 95.0
UNION ALL SELECT id_fecha, 'default_rate_increase', NULL, change, 10.0 FROM changes WHERE change > 10.0
