-- Monthly executive KPIs of the open loan book.
WITH lm AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), g AS (
  SELECT id_fecha,
         count(numero_prestamo) AS total_prestamos,
         count(*) AS n,
         CAST(sum(monto_original) AS DECIMAL(22,2)) AS monto_originado_total,
         CAST(sum(saldo_pendiente) AS DECIMAL(22,2)) AS saldo_pendiente_total,
         CAST(sum(exposicion_en_default) AS DECIMAL(22,2)) AS exposicion_total,
         count(*) FILTER (WHERE en_default) AS prestamos_default,
         CAST(sum(CASE WHEN dias_mora > 30 THEN saldo_pendiente ELSE 0 END) AS DECIMAL(22,2)) AS par_30_monto,
         CAST(sum(CASE WHEN dias_mora > 90 THEN saldo_pendiente ELSE 0 END) AS DECIMAL(22,2)) AS par_90_monto,
         CAST(sum(perdida_esperada) AS DECIMAL(22,2)) AS perdida_esperada_total,
         CAST(sum(provision_constituida) AS DECIMAL(22,2)) AS provision_constituida_total,
         sum(probabilidad_default * saldo_pendiente) AS pd_w,
         sum(perdida_dado_default * saldo_pendiente) AS lgd_w,
         CAST(sum(total_intereses_pagados) AS DECIMAL(22,2)) AS intereses_cobrados
  FROM lm WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
  GROUP BY id_fecha
)
SELECT id_fecha, total_prestamos, monto_originado_total, saldo_pendiente_total, exposicion_total,
       prestamos_default,
       round(100.0 * prestamos_default / nullif(n, 0), 2) AS tasa_default_pct,
       par_30_monto, round(100.0 * CAST(par_30_monto AS DOUBLE) / nullif(CAST(saldo_pendiente_total AS DOUBLE), 0), 2) AS par_30_pct,
       par_90_monto, round(100.0 * CAST(par_90_monto AS DOUBLE) / nullif(CAST(saldo_pendiente_total AS DOUBLE), 0), 2) AS par_90_pct,
       perdida_esperada_total, provision_constituida_total,
       round(100.0 * CAST(provision_constituida_total AS DOUBLE) / nullif(CAST(perdida_esperada_total AS DOUBLE), 0), 2)
         AS cobertura_provision_pct,
       round(CAST(pd_w AS DOUBLE) / nullif(CAST(saldo_pendiente_total AS DOUBLE), 0), 4) AS pd_promedio_ponderada,
       round(CAST(lgd_w AS DOUBLE) / nullif(CAST(saldo_pendiente_total AS DOUBLE), 0), 4) AS lgd_promedio_ponderada,
       intereses_cobrados,
       round(100.0 * CAST(intereses_cobrados AS DOUBLE) / nullif(CAST(monto_originado_total AS DOUBLE), 0), 2) AS roa_pct
FROM g
