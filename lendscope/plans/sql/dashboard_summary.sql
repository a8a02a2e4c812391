-- Month-end dashboard with top income bracket and business line by balance, and alerts.
WITH lm AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
)
, cust AS (
  SELECT id_cliente, bracket_ingreso FROM customer_profiles
  QUALIFY row_number() OVER (PARTITION BY id_cliente
                             ORDER BY fecha_observacion DESC NULLS LAST, fecha_actualizacion DESC NULLS LAST) = 1
), m AS (
  SELECT id_fecha, count(numero_prestamo) AS total_prestamos, count(*) AS n,
         count(*) FILTER (WHERE en_default) AS d, CAST(sum(saldo_pendiente) AS DOUBLE) AS bal,
         CAST(sum(perdida_esperada) AS DOUBLE) AS el, CAST(sum(provision_constituida) AS DOUBLE) AS prov,
         CAST(sum(CASE WHEN dias_mora > 30 THEN saldo_pendiente ELSE 0 END) AS DOUBLE) AS par
  FROM lm WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT') GROUP BY id_fecha
), r AS (
  SELECT *, 100.0 * d / nullif(n, 0) AS rate, 100.0 * par / nullif(bal, 0) AS par30,
         100.0 * el / nullif(bal, 0) AS elr, 100.0 * prov / nullif(el, 0) AS cov FROM m
), tb AS (
  SELECT id_fecha, bracket_ingreso FROM (
    SELECT lm.id_fecha, c.bracket_ingreso, sum(lm.saldo_pendiente) AS b
    FROM lm JOIN cust c USING (id_cliente) WHERE c.bracket_ingreso IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY id_fecha ORDER BY b DESC, bracket_ingreso) = 1
), tl AS (
  SELECT id_fecha, linea_negocio FROM (
    SELECT lm.id_fecha, p.linea_negocio, sum(lm.saldo_pendiente) AS b
    FROM lm JOIN credit_products p USING (id_producto) WHERE p.linea_negocio IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY id_fecha ORDER BY b DESC, linea_negocio) = 1
)
SELECT r.id_fecha, total_prestamos, round(bal / 1e6, 2) AS saldo_pendiente_millones,
       round(el / 1e6, 2) AS perdida_esperada_millones, round(rate, 2) AS tasa_default, round(par30, 2) AS par_30,
       round(elr, 2) AS el_rate, round(cov, 2) AS cobertura_provision,
       tb.bracket_ingreso AS top_segmento_ingreso, tl.linea_negocio AS top_linea_negocio,
       CASE WHEN rate > 25 THEN 'ALTO' ELSE 'NORMAL' END AS alerta_default,
       CASE WHEN par30 > 15 THEN 'ALTO' ELSE 'NORMAL' END AS alerta_par,
       CASE WHEN cov < 80 THEN 'BAJO' ELSE 'ADECUADO' END AS alerta_cobertura
FROM r LEFT JOIN tb USING (id_fecha) LEFT JOIN tl USING (id_fecha)
