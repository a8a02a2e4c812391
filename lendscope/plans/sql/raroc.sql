-- Monthly income, expected and unexpected loss, economic capital and RAROC per business line.
WITH lm AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), m AS (
  SELECT p.linea_negocio, lm.id_fecha,
         CAST(sum(lm.saldo_pendiente * lm.tasa_interes) AS DOUBLE) / 1200.0 AS income,
         CAST(sum(lm.perdida_esperada) AS DOUBLE) AS el,
         0.08 * CAST(sum(lm.saldo_pendiente) AS DOUBLE) AS economic_capital
  FROM lm JOIN credit_products p USING (id_producto)
  WHERE lm.estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
  GROUP BY p.linea_negocio, lm.id_fecha
)
SELECT linea_negocio, id_fecha, income, el,
       stddev_samp(el) OVER (PARTITION BY linea_negocio ORDER BY id_fecha
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS unexpected_loss,
       economic_capital,
       (income - el) / nullif(economic_capital, 0) AS raroc
FROM m
