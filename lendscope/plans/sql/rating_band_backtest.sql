-- Per rating band: exposure share, observed PD and LGD against band bounds, defaults, EL and coverage.
-- Means of decimal columns are exact decimals rounded half up, as in the job.
WITH lm AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), g AS (
  SELECT b.rating_maestro, b.grado_interno, b.banda_pd, b.banda_lgd, b.categoria_regulatoria,
         count(DISTINCT lm.numero_prestamo) AS prestamos_banda,
         CAST(sum(lm.saldo_pendiente) AS DECIMAL(22,2)) AS exposure_banda,
         CAST(round(CAST(avg(lm.probabilidad_default) AS DECIMAL(18,8)), 4) AS DOUBLE) AS pd_observada,
         round(CAST(min(b.pd_minimo) AS DOUBLE), 4) AS pd_minima_banda,
         round(CAST(min(b.pd_maximo) AS DOUBLE), 4) AS pd_maxima_banda,
         CAST(round(CAST(avg(lm.perdida_dado_default) AS DECIMAL(18,8)), 4) AS DOUBLE) AS lgd_observada,
         round(CAST(min(b.lgd_esperada) AS DOUBLE), 4) AS lgd_esperada_banda,
         count(*) FILTER (WHERE lm.en_default) AS defaults_observados,
         CAST(round(sum(lm.probabilidad_default), 0) AS BIGINT) AS defaults_esperados,
         CAST(sum(lm.perdida_esperada) AS DECIMAL(22,2)) AS perdida_esperada_total,
         CAST(sum(lm.provision_constituida) AS DECIMAL(22,2)) AS provision_constituida
  FROM lm JOIN rating_bands b USING (id_riesgo)
  WHERE lm.estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
  GROUP BY ALL
)
SELECT rating_maestro, grado_interno, banda_pd, banda_lgd, categoria_regulatoria, prestamos_banda, exposure_banda,
       round(100.0 * CAST(exposure_banda AS DOUBLE) / nullif(CAST(sum(exposure_banda) OVER () AS DOUBLE), 0), 2)
         AS participacion_exposure_pct,
       pd_observada, pd_minima_banda, pd_maxima_banda, lgd_observada, lgd_esperada_banda,
       defaults_observados, defaults_esperados, perdida_esperada_total,
       round(100.0 * CAST(perdida_esperada_total AS DOUBLE) / nullif(CAST(exposure_banda AS DOUBLE), 0), 2) AS el_rate_pct,
       provision_constituida,
       round(100.0 * CAST(provision_constituida AS DOUBLE) / nullif(CAST(perdida_esperada_total AS DOUBLE), 0), 2)
         AS cobertura_pct
FROM g
