-- Vintage analysis by origination quarter and observation month.
WITH lm AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
)
, d AS (
  SELECT *, make_date(id_fecha_originacion // 10000, (id_fecha_originacion // 100) % 100, id_fecha_originacion % 100) AS o,
            make_date(id_fecha // 10000, (id_fecha // 100) % 100, id_fecha % 100) AS b
  FROM lm WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT', 'PAGADO')
), m AS (
  SELECT *, (year(b) * 12 + month(b)) - (year(o) * 12 + month(o)) AS tm, day(b) - day(o) AS dd FROM d
), mob AS (
  SELECT *, CASE WHEN tm > 0 AND dd < 0 THEN tm - 1 WHEN tm < 0 AND dd > 0 THEN tm + 1 ELSE tm END AS mob FROM m
), g AS (
  SELECT CAST(year(o) AS INTEGER) AS anio_originacion, CAST(quarter(o) AS INTEGER) AS trimestre_originacion,
         CAST(year(b) AS INTEGER) AS anio_observacion, CAST(month(b) AS INTEGER) AS mes_observacion,
         CAST(max(mob) AS INTEGER) AS meses_vintage, count(DISTINCT numero_prestamo) AS prestamos_cohorte,
         CAST(sum(monto_original) AS DECIMAL(22,2)) AS monto_originado_cohorte,
         CAST(sum(saldo_pendiente) AS DECIMAL(22,2)) AS saldo_actual_cohorte,
         count(*) FILTER (WHERE en_default) AS defaults_acumulados, count(*) AS n,
         CAST(sum(total_intereses_pagados) AS DECIMAL(22,2)) AS intereses_cobrados_acumulados,
         CAST(sum(perdida_esperada) AS DECIMAL(22,2)) AS perdida_esperada_acumulada,
         sum(total_capital_pagado) AS paid
  FROM mob WHERE mob >= 0 GROUP BY 1, 2, 3, 4
)
SELECT anio_originacion, trimestre_originacion, anio_originacion || '-Q' || trimestre_originacion AS cohorte,
       anio_observacion, mes_observacion, meses_vintage, prestamos_cohorte, monto_originado_cohorte,
       saldo_actual_cohorte, defaults_acumulados, round(100.0 * defaults_acumulados / n, 2) AS tasa_default_acumulada_pct,
       intereses_cobrados_acumulados, perdida_esperada_acumulada,
       round(100.0 * CAST(saldo_actual_cohorte AS DOUBLE) / nullif(CAST(monto_originado_cohorte AS DOUBLE), 0), 2)
         AS factor_utilizacion_pct,
       round(100.0 * CAST(paid AS DOUBLE) / nullif(CAST(monto_originado_cohorte AS DOUBLE), 0), 2) AS amortizacion_pct
FROM g
