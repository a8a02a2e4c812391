-- Open loan book by product line, type, purpose, grade and risk category.
-- Means of decimal columns are exact decimals rounded half up, as in the job.
WITH lm AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), g AS (
  SELECT p.linea_negocio, p.tipo_producto, p.proposito_credito, p.grado_credito, p.categoria_riesgo,
         count(DISTINCT lm.numero_prestamo) AS total_prestamos,
         CAST(sum(lm.monto_original) AS DECIMAL(22,2)) AS monto_originado,
         CAST(sum(lm.saldo_pendiente) AS DECIMAL(22,2)) AS saldo_pendiente,
         count(*) FILTER (WHERE lm.en_default) AS prestamos_default,
         count(*) AS n,
         round(avg(CAST(lm.dias_mora AS DOUBLE)), 1) AS dias_mora_promedio,
         count(*) FILTER (WHERE lm.categoria_mora = 'AL_DIA') AS al_dia_count,
         count(*) FILTER (WHERE lm.categoria_mora = 'MORA_30') AS mora_30_count,
         count(*) FILTER (WHERE lm.categoria_mora = 'MORA_60') AS mora_60_count,
         count(*) FILTER (WHERE lm.categoria_mora = 'MORA_90') AS mora_90_count,
         count(*) FILTER (WHERE lm.categoria_mora = 'DEFAULT') AS default_count,
         CAST(round(CAST(avg(lm.probabilidad_default) AS DECIMAL(18,8)), 4) AS DOUBLE) AS pd_promedio,
         CAST(round(CAST(avg(lm.perdida_dado_default) AS DECIMAL(18,8)), 4) AS DOUBLE) AS lgd_promedio,
         CAST(sum(lm.perdida_esperada) AS DECIMAL(22,2)) AS perdida_esperada_total,
         CAST(sum(lm.total_intereses_pagados) AS DECIMAL(22,2)) AS intereses_cobrados_total
  FROM lm JOIN credit_products p USING (id_producto)
  WHERE lm.estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
  GROUP BY ALL
)
SELECT linea_negocio, tipo_producto, proposito_credito, grado_credito, categoria_riesgo, total_prestamos,
       monto_originado, saldo_pendiente, prestamos_default,
       round(100.0 * prestamos_default / nullif(n, 0), 2) AS tasa_default_pct, dias_mora_promedio,
       al_dia_count, mora_30_count, mora_60_count, mora_90_count, default_count, pd_promedio, lgd_promedio,
       perdida_esperada_total, intereses_cobrados_total,
       round(100.0 * CAST(intereses_cobrados_total AS DOUBLE) / nullif(CAST(monto_originado AS DOUBLE), 0), 2)
         AS roa_producto
FROM g
