-- Numeric application measures ranked by Pearson correlation with default (nulls and NaN as 0).
WITH apps AS (
  SELECT * REPLACE (CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
                    CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income,
                    CASE WHEN isnan(monthly_payment) THEN NULL ELSE monthly_payment END AS monthly_payment)
  FROM (SELECT DISTINCT * FROM loan_applications)
), enriched AS (
  SELECT *,
         CASE WHEN loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag,
         CASE loan_grade WHEN 'A' THEN 0.1 WHEN 'B' THEN 0.2 WHEN 'C' THEN 0.3 WHEN 'D' THEN 0.4 WHEN 'E' THEN 0.5
                         WHEN 'F' THEN 0.6 WHEN 'G' THEN 0.7 ELSE 0.4 END AS lgd_estimate,
         loan_amnt AS ead_amount,
         (CASE WHEN cb_person_default_on_file = 'Y' THEN 30.0 ELSE 0.0 END)
           + coalesce(10.0 * (7 - CASE loan_grade WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 WHEN 'D' THEN 3
                                                  WHEN 'E' THEN 4 WHEN 'F' THEN 5 WHEN 'G' THEN 6 END), 0.0)
           + CASE WHEN loan_int_rate IS NULL THEN 0.0 ELSE least(40.0 * loan_int_rate / 23.22, 40.0) END AS risk_score
  FROM apps
)
, b AS (
  SELECT CAST(default_flag AS DOUBLE) AS y,
         coalesce(CAST(person_age AS DOUBLE), 0) AS person_age, coalesce(CAST(person_income AS DOUBLE), 0) AS person_income,
         coalesce(CAST(person_emp_length AS DOUBLE), 0) AS person_emp_length, coalesce(CAST(loan_amnt AS DOUBLE), 0) AS loan_amnt,
         coalesce(loan_int_rate, 0) AS loan_int_rate, coalesce(loan_percent_income, 0) AS loan_percent_income,
         coalesce(CAST(cb_person_cred_hist_length AS DOUBLE), 0) AS cb_person_cred_hist_length,
         coalesce(risk_score, 0) AS risk_score, coalesce(CAST(lgd_estimate AS DOUBLE), 0) AS lgd_estimate
  FROM enriched
), u AS (SELECT * FROM b UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE (y))))),
r AS (
  SELECT column_name,
         CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) ELSE 0.0 END AS r
  FROM u GROUP BY column_name
)
SELECT column_name, r, 100 * abs(r) AS importance, CASE WHEN r >= 0 THEN 'positive' ELSE 'negative' END AS direction,
       CAST(row_number() OVER (ORDER BY abs(r) DESC, column_name) AS INTEGER) AS rank
FROM r
