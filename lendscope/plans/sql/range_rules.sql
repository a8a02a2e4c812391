-- Values outside each column's inclusive allowed range (NaN counts, nulls pass).
WITH t AS (SELECT * FROM loan_applications),
r AS (
  SELECT 'person_age' AS column_name, 18.0 AS low, 90.0 AS high,
         count(*) FILTER (WHERE person_age IS NOT NULL AND NOT (person_age BETWEEN 18 AND 90)) AS violations FROM t
  UNION ALL SELECT 'person_income', 1.0, 1e8,
         count(*) FILTER (WHERE person_income IS NOT NULL AND NOT (person_income BETWEEN 1 AND 1e8)) FROM t
  UNION ALL SELECT 'person_emp_length', 0.0, 60.0,
         count(*) FILTER (WHERE person_emp_length IS NOT NULL AND NOT (person_emp_length BETWEEN 0 AND 60)) FROM t
  UNION ALL SELECT 'loan_amnt', 1.0, 1e6,
         count(*) FILTER (WHERE loan_amnt IS NOT NULL AND NOT (loan_amnt BETWEEN 1 AND 1e6)) FROM t
  UNION ALL SELECT 'loan_int_rate', 0.0, 60.0,
         count(*) FILTER (WHERE loan_int_rate IS NOT NULL AND (isnan(loan_int_rate) OR NOT (loan_int_rate BETWEEN 0 AND 60))) FROM t
  UNION ALL SELECT 'loan_percent_income', 0.0, 1.0,
         count(*) FILTER (WHERE loan_percent_income IS NOT NULL
                          AND (isnan(loan_percent_income) OR NOT (loan_percent_income BETWEEN 0 AND 1))) FROM t
  UNION ALL SELECT 'cb_person_cred_hist_length', 0.0, 80.0,
         count(*) FILTER (WHERE cb_person_cred_hist_length IS NOT NULL AND NOT (cb_person_cred_hist_length BETWEEN 0 AND 80)) FROM t
)
SELECT column_name, low, high, violations, violations = 0 AS passed FROM r
