-- Catalogue entries after all corrections: the latest non-null value of each column wins.
WITH changes AS (
  SELECT *, upper(trim(codigo)) AS code, row_number() OVER (ORDER BY fecha_cambio, change_id) AS place FROM catalogue_changes
), applied AS (
  SELECT catalogo, code, arg_max(activo, place) FILTER (activo IS NOT NULL) AS activo,
         arg_max(tasa_interes_base, place) FILTER (tasa_interes_base IS NOT NULL) AS tasa,
         arg_max(lgd_esperada, place) FILTER (lgd_esperada IS NOT NULL) AS lgd, count(*) AS n, max(fecha_cambio) AS last_change
  FROM changes GROUP BY catalogo, code
)
SELECT 'PRODUCTO', p.codigo_producto, coalesce(a.activo, p.activo), coalesce(a.tasa, p.tasa_interes_base), NULL, coalesce(n, 0), last_change
FROM credit_products p LEFT JOIN applied a ON a.catalogo = 'PRODUCTO' AND a.code = upper(trim(p.codigo_producto))
UNION ALL
SELECT 'RIESGO', r.codigo_riesgo, coalesce(a.activo, r.activo), NULL, coalesce(a.lgd, r.lgd_esperada), coalesce(n, 0), last_change
FROM rating_bands r LEFT JOIN applied a ON a.catalogo = 'RIESGO' AND a.code = upper(trim(r.codigo_riesgo))
