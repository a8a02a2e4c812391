-- The rating band and regulatory category of each loan-month's default probability.
WITH lm AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), top AS (SELECT max(pd_maximo) AS m FROM rating_bands)
SELECT lm.numero_prestamo, lm.id_fecha, lm.probabilidad_default, b.id_riesgo AS id_riesgo_asignado, b.codigo_riesgo,
       b.categoria_regulatoria, coalesce(lm.id_riesgo = b.id_riesgo, false) AS band_matches
FROM lm LEFT JOIN rating_bands b
  ON lm.probabilidad_default >= b.pd_minimo
 AND (lm.probabilidad_default < b.pd_maximo OR (b.pd_maximo = (SELECT m FROM top) AND lm.probabilidad_default = b.pd_maximo))
