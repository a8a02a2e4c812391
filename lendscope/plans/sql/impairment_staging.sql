-- Loans, exposure and expected credit loss per month and impairment stage.
WITH current_rows AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha ORDER BY fecha_actualizacion DESC, id_prestamo DESC) = 1
), book AS (
  SELECT * FROM current_rows WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
), first_rows AS (
  SELECT numero_prestamo, arg_min(coalesce(probabilidad_default, -1), id_fecha) AS first_pd FROM book GROUP BY 1
), staged AS (
  SELECT b.*, CASE WHEN estado_prestamo = 'DEFAULT' OR dias_mora > 90 THEN 3
                   WHEN dias_mora > 30 OR (first_pd >= 0 AND probabilidad_default > 2 * first_pd) THEN 2 ELSE 1 END AS stage
  FROM book b LEFT JOIN first_rows f ON b.numero_prestamo IS NOT DISTINCT FROM f.numero_prestamo
), rated AS (
  SELECT *, CASE WHEN stage = 3 THEN 1.0 WHEN probabilidad_default IS NOT NULL
                 THEN least(greatest(CAST(probabilidad_default AS DOUBLE), 0), 1) END AS pd,
         CAST(perdida_dado_default AS DOUBLE) * CAST(exposicion_en_default AS DOUBLE) AS severity,
         lag(stage) OVER (PARTITION BY numero_prestamo ORDER BY id_fecha) AS stage_before
  FROM staged
), losses AS (
  SELECT *, coalesce(pd * severity, 0) AS e12,
         coalesce((1 - pow(1 - pd, greatest(coalesce(plazo_restante, 12), 12) / 12.0)) * severity, 0) AS life
  FROM rated
)
SELECT id_fecha, stage, count(*) AS loans, coalesce(sum(CAST(exposicion_en_default AS DOUBLE)), 0) AS exposure, sum(e12) AS ecl_12m,
       sum(life) AS ecl_lifetime, CASE WHEN stage = 1 THEN sum(e12) ELSE sum(life) END AS required,
       coalesce(sum(CAST(provision_constituida AS DOUBLE)), 0) AS held, count(*) FILTER (stage_before <> stage) AS moved_in
FROM losses GROUP BY id_fecha, stage
