-- Applied payments per loan and month split into components, with running principal and interest.
WITH p AS (
  SELECT *, CAST((id_fecha_pago // 10000) * 100 + (id_fecha_pago // 100) % 100 AS INTEGER) AS month
  FROM (SELECT DISTINCT * FROM loan_payments) WHERE estado_pago = 'APLICADO'
), g AS (
  SELECT numero_prestamo, month, count(*) AS payments,
         CAST(coalesce(sum(monto_total_pago), 0) AS DECIMAL(20,2)) AS total,
         CAST(coalesce(sum(monto_capital), 0) AS DECIMAL(20,2)) AS principal,
         CAST(coalesce(sum(monto_interes), 0) AS DECIMAL(20,2)) AS interest,
         CAST(coalesce(sum(monto_mora), 0) AS DECIMAL(20,2)) AS late_fees,
         CAST(coalesce(sum(monto_otros_cargos), 0) AS DECIMAL(20,2)) AS other,
         count(*) FILTER (WHERE coalesce(monto_total_pago, 0) <> coalesce(monto_capital, 0) + coalesce(monto_interes, 0)
                                 + coalesce(monto_mora, 0) + coalesce(monto_otros_cargos, 0)) AS mismatches
  FROM p GROUP BY ALL
)
SELECT *, CAST(sum(principal) OVER w AS DECIMAL(20,2)) AS cum_principal,
       CAST(sum(interest) OVER w AS DECIMAL(20,2)) AS cum_interest
FROM g
WINDOW w AS (PARTITION BY numero_prestamo ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
