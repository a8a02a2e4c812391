-- Provisions held over the balance more than 30 days late, at the newest month-end.
WITH lm AS (
  SELECT * FROM loan_months
  WHERE id_fecha = (SELECT max(id_fecha) FROM loan_months)
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), a AS (
  SELECT CAST(sum(provision_constituida) AS DECIMAL(22,2)) AS provisions,
         CAST(sum(CASE WHEN dias_mora > 30 THEN saldo_pendiente ELSE 0 END) AS DECIMAL(22,2)) AS overdue_balance
  FROM lm
)
SELECT provisions, overdue_balance,
       round_even(100.0 * CAST(provisions AS DOUBLE) / nullif(CAST(overdue_balance AS DOUBLE), 0), 2) AS cobertura_pct
FROM a
