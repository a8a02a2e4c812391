-- Default rate and count, PD, LGD and EAD-ratio means and spreads, and EL on approved amount at the newest month.
WITH lm AS (
  SELECT * FROM loan_months
  WHERE id_fecha = (SELECT max(id_fecha) FROM loan_months)
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), x AS (
  SELECT en_default, CAST(probabilidad_default AS DOUBLE) AS pd, CAST(perdida_dado_default AS DOUBLE) AS lgd,
         CAST(exposicion_en_default AS DOUBLE) / nullif(CAST(monto_original AS DOUBLE), 0) AS ead,
         CAST(monto_original AS DOUBLE) AS amount
  FROM lm
)
SELECT count(*) AS rows, count(*) FILTER (WHERE en_default) AS default_count,
       count(*) FILTER (WHERE en_default) / count(*) AS default_rate,
       avg(pd) AS pd_mean, stddev_samp(pd) AS pd_std, avg(lgd) AS lgd_mean, stddev_samp(lgd) AS lgd_std,
       avg(ead) AS ead_mean, stddev_samp(ead) AS ead_std, sum(pd * lgd * ead * amount) AS total_el,
       sum(pd * lgd * ead * amount) / sum(amount) AS el_rate
FROM x
