-- Daily calendar over the loan fact's date range with date parts and period flags (weeks start on Sunday).
WITH r AS (
  SELECT make_date(min(id_fecha) // 10000, (min(id_fecha) // 100) % 100, min(id_fecha) % 100) AS s,
         make_date(max(id_fecha) // 10000, (max(id_fecha) // 100) % 100, max(id_fecha) % 100) AS e
  FROM loan_months
), d AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS fecha FROM r)
SELECT CAST(year(fecha) * 10000 + month(fecha) * 100 + day(fecha) AS INTEGER) AS id_fecha, fecha,
       CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, CAST(quarter(fecha) AS INTEGER) AS trimestre,
       CAST((dayofyear(fecha) + 7 - (dayofweek(fecha) + 1)) // 7 AS INTEGER) AS semana,
       CAST(dayofweek(fecha) + 1 AS INTEGER) AS dia_semana, monthname(fecha) AS mes_nombre,
       'Q' || quarter(fecha) AS trimestre_nombre, fecha = last_day(fecha) AS es_fin_mes,
       dayofweek(fecha) BETWEEN 1 AND 5 AS es_dia_habil,
       CASE WHEN fecha = last_day(fecha) AND month(fecha) IN (3, 6, 9, 12) THEN 'TRIMESTRE' ELSE 'MENSUAL' END
         AS periodo_regulatorio
FROM d
