-- Product-limit curves of default and repayment per origination quarter and month on book.
WITH lm AS (
  SELECT *, (id_fecha // 10000 * 12 + id_fecha // 100 % 100) - (id_fecha_originacion // 10000 * 12 + id_fecha_originacion // 100 % 100) AS age
  FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha
                             ORDER BY fecha_actualizacion DESC NULLS LAST, id_prestamo DESC) = 1
), r AS (
  SELECT *, min(CASE WHEN estado_prestamo IN ('DEFAULT', 'PAGADO') THEN id_fecha END) OVER (PARTITION BY numero_prestamo) AS ended,
         max(id_fecha) OVER (PARTITION BY numero_prestamo) AS last,
         first_value(id_fecha_originacion) OVER (PARTITION BY numero_prestamo ORDER BY id_fecha) AS origination
  FROM lm WHERE age >= 0
), loan AS (
  SELECT (origination // 10000) || '-Q' || ((origination // 100 % 100 + 2) // 3) AS cohort, age,
         CASE WHEN ended IS NOT NULL THEN estado_prestamo END AS outcome
  FROM r WHERE id_fecha = coalesce(ended, last)
), ages AS (
  SELECT cohort, unnest(range(0, max(age) + 1)) AS age FROM loan GROUP BY cohort
), n AS (
  SELECT a.cohort, a.age, count(*) FILTER (WHERE l.age >= a.age) AS at_risk, count(*) FILTER (WHERE l.age = a.age AND outcome = 'DEFAULT') AS defaults,
         count(*) FILTER (WHERE l.age = a.age AND outcome = 'PAGADO') AS repayments, count(*) FILTER (WHERE l.age = a.age AND outcome IS NULL) AS censored
  FROM ages a JOIN loan l ON l.cohort = a.cohort GROUP BY a.cohort, a.age
), s AS (
  SELECT *, coalesce(product(1 - (defaults + repayments) / at_risk) OVER (PARTITION BY cohort ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS survival
  FROM n
)
SELECT cohort, CAST(age AS INTEGER) AS month_on_book, at_risk, defaults, repayments, censored,
       sum(survival * defaults / at_risk) OVER w AS cumulative_default, sum(survival * repayments / at_risk) OVER w AS cumulative_repayment
FROM s WINDOW w AS (PARTITION BY cohort ORDER BY age)
