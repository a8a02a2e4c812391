-- Each loan-month with the customer version valid on its month-end.
WITH obs AS (
  SELECT *, lag(bracket_ingreso) OVER w AS pb, lag(segmento_cliente) OVER w AS ps, lag(score_crediticio) OVER w AS pc,
         row_number() OVER w AS k
  FROM (SELECT DISTINCT * FROM customer_profiles)
  WINDOW w AS (PARTITION BY id_cliente ORDER BY fecha_observacion, fecha_actualizacion)
), starts AS (
  SELECT * FROM obs
  WHERE k = 1 OR bracket_ingreso IS DISTINCT FROM pb OR segmento_cliente IS DISTINCT FROM ps
        OR score_crediticio IS DISTINCT FROM pc
), versions AS (
  SELECT id_cliente, CAST(row_number() OVER v AS INTEGER) AS version, codigo_cliente, bracket_ingreso, segmento_cliente,
         score_crediticio, fecha_observacion AS fecha_inicio,
         coalesce(CAST(lead(fecha_observacion) OVER v - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS fecha_fin,
         lead(fecha_observacion) OVER v IS NULL AS es_actual
  FROM starts
  WINDOW v AS (PARTITION BY id_cliente ORDER BY fecha_observacion, fecha_actualizacion)
)
, lm AS (
  SELECT numero_prestamo, id_fecha, id_cliente,
         make_date(id_fecha // 10000, (id_fecha // 100) % 100, id_fecha % 100) AS d
  FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
)
SELECT lm.numero_prestamo, lm.id_fecha, lm.id_cliente, v.version, v.bracket_ingreso, v.segmento_cliente, v.score_crediticio
FROM lm LEFT JOIN versions v ON v.id_cliente = lm.id_cliente AND lm.d BETWEEN v.fecha_inicio AND v.fecha_fin
