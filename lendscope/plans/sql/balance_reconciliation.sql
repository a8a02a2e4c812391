-- Monthly change of the loan book by cause, against payments and provisions.
WITH lm AS (
    SELECT numero_prestamo, id_fecha, coalesce(saldo_pendiente, 0) AS balance, provision_constituida FROM loan_months
    QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), dates AS (
    SELECT id_fecha, lag(id_fecha) OVER (ORDER BY id_fecha) AS previous FROM (SELECT DISTINCT id_fecha FROM lm)
), earlier AS (
    SELECT d.id_fecha, numero_prestamo, balance FROM dates d JOIN lm ON lm.id_fecha = d.previous
), moves AS (
    SELECT id_fecha, numero_prestamo, e.balance AS before, lm.balance AS now, lm.provision_constituida AS provision
    FROM lm FULL JOIN earlier e USING (id_fecha, numero_prestamo)
), paid AS (
    SELECT m.id_fecha, sum(p.monto_capital) AS principal
    FROM (SELECT DISTINCT * FROM loan_payments) p
    JOIN dates d ON p.id_fecha_pago > d.previous AND p.id_fecha_pago <= d.id_fecha
    JOIN moves m ON m.id_fecha = d.id_fecha AND m.numero_prestamo = p.numero_prestamo
    WHERE p.estado_pago = 'APLICADO' AND m.before IS NOT NULL AND m.now IS NOT NULL GROUP BY 1
), ledger AS (
    SELECT id_fecha, coalesce(sum(provision_constituida), 0) AS provisions_ledger FROM loan_provisions GROUP BY 1
), book AS (
    SELECT id_fecha, coalesce(sum(before), 0) AS opening, coalesce(sum(now) FILTER (before IS NULL), 0) AS new_loans,
        coalesce(sum(before) FILTER (now IS NULL), 0) AS dropped, coalesce(sum(before - now), 0) AS reduction,
        coalesce(sum(now), 0) AS closing, coalesce(sum(provision), 0) AS provisions_loans
    FROM moves GROUP BY 1
)
SELECT id_fecha, opening, new_loans, dropped, reduction, closing, coalesce(principal, 0) AS principal_paid,
    reduction - coalesce(principal, 0) AS unexplained, provisions_loans, provisions_ledger
FROM book LEFT JOIN paid USING (id_fecha) LEFT JOIN ledger USING (id_fecha)
