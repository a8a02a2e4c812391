-- Accepted loan-months of the conformed fact with assigned rating band, arrears class and recomputed EL.
WITH lm AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), accepted AS (
  SELECT * FROM lm
  WHERE estado_prestamo IS NOT NULL AND fecha_proceso IS NOT NULL AND id_cliente IS NOT NULL AND id_fecha IS NOT NULL
    AND id_fecha_originacion IS NOT NULL AND id_prestamo IS NOT NULL AND id_producto IS NOT NULL AND id_riesgo IS NOT NULL
    AND monto_actual IS NOT NULL AND monto_original IS NOT NULL AND numero_prestamo IS NOT NULL AND plazo_meses IS NOT NULL
    AND plazo_restante IS NOT NULL AND saldo_pendiente IS NOT NULL AND tasa_interes IS NOT NULL
    AND id_producto IN (SELECT id_producto FROM credit_products)
    AND id_riesgo IN (SELECT id_riesgo FROM rating_bands)
    AND id_cliente IN (SELECT id_cliente FROM customer_profiles)
), top AS (SELECT max(pd_maximo) AS m FROM rating_bands)
SELECT a.numero_prestamo, a.id_fecha, a.id_prestamo, a.id_cliente, a.saldo_pendiente, a.probabilidad_default,
       b.id_riesgo AS banda_asignada,
       CASE WHEN a.dias_mora IS NULL OR a.dias_mora <= 0 THEN 'AL_DIA' WHEN a.dias_mora <= 30 THEN 'MORA_30'
            WHEN a.dias_mora <= 60 THEN 'MORA_60' WHEN a.dias_mora <= 90 THEN 'MORA_90' ELSE 'DEFAULT' END AS categoria_mora_calc,
       CAST(round(a.probabilidad_default * a.perdida_dado_default * a.exposicion_en_default, 2) AS DECIMAL(12,2)) AS el_calc
FROM accepted a LEFT JOIN rating_bands b
  ON a.probabilidad_default >= b.pd_minimo
 AND (a.probabilidad_default < b.pd_maximo OR (b.pd_maximo = (SELECT m FROM top) AND a.probabilidad_default = b.pd_maximo))
