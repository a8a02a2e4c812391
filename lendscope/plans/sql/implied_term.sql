-- Implied loan term in months from amount, rate and the stated monthly payment.
WITH apps AS (
  SELECT * REPLACE (CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
                    CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income,
                    CASE WHEN isnan(monthly_payment) THEN NULL ELSE monthly_payment END AS monthly_payment)
  FROM (SELECT DISTINCT * FROM loan_applications)
)
, t AS (
  SELECT application_id, loan_int_rate / 1200.0 AS r, CAST(loan_amnt AS DOUBLE) AS p, monthly_payment AS pay FROM apps
)
SELECT application_id,
       CAST(CASE WHEN r > 0 AND p > 0 AND pay > 0 AND 1 - p * r / pay > 0
                 THEN least(greatest(ceil(-ln(1 - p * r / pay) / ln(1 + r)), 6), 120) END AS INTEGER) AS loan_term_est
FROM t
