-- Warehouse data-quality rules on the current loan fact: checked and failed rows, share valid, pass or fail.
WITH lm AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), cells AS (
  SELECT count(*) * (SELECT count(*) FROM (DESCRIBE loan_months)) AS c,
         (SELECT count(*) FROM (SELECT COLUMNS(*)::VARCHAR FROM lm) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS(*))) WHERE v IS NULL)
           AS f
  FROM lm
), r AS (
  SELECT 'pd_range' AS rule, count(probabilidad_default) AS checked,
         count(*) FILTER (WHERE NOT (probabilidad_default BETWEEN 0 AND 1)) AS failed FROM lm
  UNION ALL SELECT 'lgd_range', count(perdida_dado_default),
         count(*) FILTER (WHERE NOT (perdida_dado_default BETWEEN 0 AND 1)) FROM lm
  UNION ALL SELECT 'positive_amounts', count(*) FILTER (WHERE monto_original IS NOT NULL AND saldo_pendiente IS NOT NULL),
         count(*) FILTER (WHERE NOT (monto_original > 0 AND saldo_pendiente >= 0)) FROM lm
  UNION ALL SELECT 'el_identity',
         count(*) FILTER (WHERE probabilidad_default IS NOT NULL AND perdida_dado_default IS NOT NULL
                          AND exposicion_en_default IS NOT NULL AND perdida_esperada IS NOT NULL),
         count(*) FILTER (WHERE abs(perdida_esperada - round(probabilidad_default * perdida_dado_default * exposicion_en_default, 2)) > 0.01)
  FROM lm
  UNION ALL SELECT 'provision_le_el', count(*) FILTER (WHERE provision_requerida IS NOT NULL AND perdida_esperada IS NOT NULL),
         count(*) FILTER (WHERE provision_requerida > perdida_esperada) FROM lm
  UNION ALL SELECT 'completeness', c, f FROM cells
)
SELECT rule, CAST(checked AS BIGINT) AS checked, CAST(failed AS BIGINT) AS failed,
       CASE WHEN checked > 0 THEN 100.0 * (checked - failed) / checked END AS pct_valid,
       CASE WHEN rule = 'completeness' THEN coalesce(100.0 * (checked - failed) / nullif(checked, 0) >= 95, false)
            ELSE coalesce(100.0 - 100.0 * (checked - failed) / nullif(checked, 0) <= 10, true) END AS passed
FROM r
