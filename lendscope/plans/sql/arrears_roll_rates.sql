-- Loans and balance that move from one arrears class to another by the next month.
WITH current_rows AS (
  SELECT *, CASE WHEN estado_prestamo IN ('PAGADO', 'DEFAULT') THEN estado_prestamo WHEN coalesce(dias_mora, 0) <= 0 THEN 'AL_DIA'
                 WHEN dias_mora <= 30 THEN 'MORA_30' WHEN dias_mora <= 60 THEN 'MORA_60' WHEN dias_mora <= 90 THEN 'MORA_90' ELSE 'DEFAULT' END AS class,
         id_fecha // 10000 * 12 + id_fecha // 100 % 100 AS month
  FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha ORDER BY fecha_actualizacion DESC, id_prestamo DESC) = 1
), moves AS (
  SELECT a.id_fecha, a.class AS from_class, b.class AS to_class, count(*) AS loans, coalesce(sum(a.saldo_pendiente), 0) AS balance
  FROM current_rows a LEFT JOIN current_rows b ON a.numero_prestamo = b.numero_prestamo AND b.month = a.month + 1
  WHERE a.class <> 'PAGADO' AND a.id_fecha <> (SELECT max(id_fecha) FROM current_rows)
  GROUP BY 1, 2, 3
)
SELECT *, 100.0 * loans / sum(loans) OVER s AS loans_pct,
       100.0 * CAST(balance AS DOUBLE) / nullif(CAST(sum(balance) OVER s AS DOUBLE), 0) AS balance_pct
FROM moves WINDOW s AS (PARTITION BY id_fecha, from_class)
