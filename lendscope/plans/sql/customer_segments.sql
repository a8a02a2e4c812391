-- Open book by income bracket, age group, segment and region of each customer's current profile.
-- Means of decimal columns are exact decimals rounded half up, as in the job.
WITH lm AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), cust AS (
  SELECT * FROM customer_profiles
  QUALIFY row_number() OVER (PARTITION BY id_cliente
                             ORDER BY fecha_observacion DESC NULLS LAST, fecha_actualizacion DESC NULLS LAST) = 1
), g AS (
  SELECT c.bracket_ingreso, c.grupo_edad, c.segmento_cliente, c.region,
         count(DISTINCT lm.numero_prestamo) AS total_prestamos,
         CAST(sum(lm.saldo_pendiente) AS DECIMAL(22,2)) AS exposure_total,
         count(*) FILTER (WHERE lm.en_default) AS prestamos_default,
         count(*) AS n,
         CAST(sum(lm.perdida_esperada) AS DECIMAL(22,2)) AS perdida_esperada,
         count(*) FILTER (WHERE p.grado_credito = 'A') AS grado_a_count,
         count(*) FILTER (WHERE p.grado_credito = 'B') AS grado_b_count,
         count(*) FILTER (WHERE p.grado_credito = 'C') AS grado_c_count,
         count(*) FILTER (WHERE p.grado_credito IN ('D', 'E', 'F', 'G')) AS grado_alto_riesgo_count,
         CAST(round(CAST(avg(lm.monto_original) AS DECIMAL(18,6)), 2) AS DOUBLE) AS ticket_promedio,
         CAST(round(CAST(avg(lm.ratio_deuda_ingreso) AS DECIMAL(18,8)), 4) AS DOUBLE) AS dti_promedio,
         sum(lm.total_intereses_pagados) AS interest,
         sum(lm.monto_original) AS originated
  FROM lm JOIN cust c USING (id_cliente) JOIN credit_products p USING (id_producto)
  WHERE lm.estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
  GROUP BY ALL
)
SELECT bracket_ingreso, grupo_edad, segmento_cliente, region, total_prestamos, exposure_total, prestamos_default,
       round(100.0 * prestamos_default / nullif(n, 0), 2) AS tasa_default_pct,
       perdida_esperada,
       round(100.0 * CAST(perdida_esperada AS DOUBLE) / nullif(CAST(exposure_total AS DOUBLE), 0), 2) AS el_rate_pct,
       grado_a_count, grado_b_count, grado_c_count, grado_alto_riesgo_count, ticket_promedio, dti_promedio,
       round(100.0 * CAST(interest AS DOUBLE) / nullif(CAST(originated AS DOUBLE), 0), 2) AS roa_segmento
FROM g
