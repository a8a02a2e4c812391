-- Four definitions of expected loss per month and the parts that explain their gaps.
WITH current_rows AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha ORDER BY fecha_actualizacion DESC, id_prestamo DESC) = 1
), book AS (
  SELECT * FROM current_rows WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
), parts AS (
  SELECT id_fecha, coalesce(en_default, false) AS d, CAST(perdida_dado_default * exposicion_en_default AS DECIMAL(20,6)) AS s,
         CAST(CAST(probabilidad_default AS DECIMAL(6,4)) * CAST(perdida_dado_default * exposicion_en_default AS DECIMAL(20,6)) AS DECIMAL(30,10)) AS p,
         perdida_esperada AS stored
  FROM book
), sums AS (
  SELECT id_fecha, coalesce(sum(p), 0) AS el_model, coalesce(sum(stored), 0) AS el_stored, coalesce(sum(s) FILTER (d), 0) AS el_defaults,
         CAST(count(*) FILTER (d) AS DOUBLE) / count(*) * coalesce(sum(s) FILTER (NOT d), 0) AS proxy_performing,
         coalesce(sum(p) FILTER (NOT d), 0) AS model_performing, coalesce(sum(stored - p), 0) AS value_gap,
         coalesce(sum(stored) FILTER (p IS NULL), 0) AS stored_only, coalesce(sum(p) FILTER (stored IS NULL), 0) AS model_only
  FROM parts GROUP BY id_fecha
)
SELECT id_fecha, round(el_model, 2), round(el_stored, 2), round(CAST(el_defaults AS DOUBLE) + proxy_performing, 2), round(el_defaults, 2),
       round(proxy_performing, 2), round(model_performing, 2), round(value_gap, 2), round(stored_only, 2), round(model_only, 2)
FROM sums
