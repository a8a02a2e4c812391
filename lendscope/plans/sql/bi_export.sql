-- The executive KPI columns published for the BI tool: floating values rounded half to even to 4 places.
WITH lm AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), g AS (
  SELECT id_fecha, count(numero_prestamo) AS total_prestamos, count(*) AS n,
         CAST(sum(saldo_pendiente) AS DECIMAL(22,2)) AS saldo_pendiente_total,
         count(*) FILTER (WHERE en_default) AS prestamos_default,
         CAST(sum(CASE WHEN dias_mora > 30 THEN saldo_pendiente ELSE 0 END) AS DECIMAL(22,2)) AS par_30_monto,
         sum(probabilidad_default * saldo_pendiente) AS pd_w
  FROM lm WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT') GROUP BY id_fecha
)
SELECT id_fecha, total_prestamos, saldo_pendiente_total,
       round_even(round(100.0 * prestamos_default / nullif(n, 0), 2), 4) AS tasa_default_pct,
       round_even(round(100.0 * CAST(par_30_monto AS DOUBLE) / nullif(CAST(saldo_pendiente_total AS DOUBLE), 0), 2), 4)
         AS par_30_pct,
       round_even(round(CAST(pd_w AS DOUBLE) / nullif(CAST(saldo_pendiente_total AS DOUBLE), 0), 4), 4) AS pd_promedio_ponderada
FROM g
