-- The fact after loading everything updated up to 2024-06-30 23:59:59 UTC and merging the later updates.
WITH base AS (
  SELECT numero_prestamo, id_fecha, id_prestamo, fecha_actualizacion FROM loan_months
  WHERE fecha_actualizacion <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), inc AS (
  SELECT numero_prestamo, id_fecha, id_prestamo, fecha_actualizacion FROM loan_months
  WHERE fecha_actualizacion > TIMESTAMPTZ '2024-06-30 23:59:59+00'
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
)
SELECT numero_prestamo, id_fecha, coalesce(i.id_prestamo, b.id_prestamo) AS id_prestamo,
       CASE WHEN i.id_prestamo IS NOT NULL THEN i.fecha_actualizacion ELSE b.fecha_actualizacion END AS fecha_actualizacion,
       b.id_prestamo IS NULL AS is_new, b.id_prestamo IS NOT NULL AND i.id_prestamo IS NOT NULL AS is_changed
FROM base b FULL JOIN inc i USING (numero_prestamo, id_fecha)
