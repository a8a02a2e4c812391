-- Predicted PD of each month's performing loans against default over the next 12 months, per grade.
WITH lm AS (
  SELECT *, (id_fecha // 10000) * 12 + (id_fecha // 100) % 100 AS m FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), last AS (
  SELECT max((id_fecha // 10000) * 12 + (id_fecha // 100) % 100) AS last_m FROM loan_months
), flagged AS (
  SELECT lm.*,
         max(CASE WHEN estado_prestamo = 'DEFAULT' THEN 1 ELSE 0 END)
           OVER (PARTITION BY numero_prestamo ORDER BY m RANGE BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS ahead
  FROM lm
), g AS (
  SELECT f.id_fecha, f.m, b.grado_interno, count(*) AS loans,
         avg(CAST(f.probabilidad_default AS DOUBLE)) AS predicted,
         sum(coalesce(f.ahead, 0)) AS defaulted
  FROM flagged f LEFT JOIN rating_bands b USING (id_riesgo)
  WHERE f.estado_prestamo IN ('VIGENTE', 'VENCIDO') AND f.m <= (SELECT last_m FROM last) - 12
  GROUP BY f.id_fecha, f.m, b.grado_interno
)
SELECT id_fecha, grado_interno, loans, predicted, CAST(defaulted AS DOUBLE) / loans AS observed,
       CAST(sum(defaulted) OVER w AS DOUBLE) / nullif(sum(loans) OVER w, 0) AS historical
FROM g
WINDOW w AS (PARTITION BY grado_interno ORDER BY m RANGE BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING)
