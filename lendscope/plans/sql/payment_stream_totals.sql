-- Applied payments per loan, each payment id counted once.
WITH p AS (SELECT DISTINCT * FROM loan_payments WHERE estado_pago = 'APLICADO')
SELECT numero_prestamo, count(*) AS payments,
       CAST(sum(monto_total_pago) AS DECIMAL(20,2)) AS total_paid,
       CAST(sum(monto_capital) AS DECIMAL(20,2)) AS principal_paid,
       CAST(sum(monto_interes) AS DECIMAL(20,2)) AS interest_paid,
       max(id_fecha_pago) AS last_payment
FROM p GROUP BY numero_prestamo
