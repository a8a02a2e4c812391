-- Exact median of each numeric application column (NaN as missing) and the number of cells it fills.
WITH t AS (
  SELECT * REPLACE (CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
                    CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income,
                    CASE WHEN isnan(monthly_payment) THEN NULL ELSE monthly_payment END AS monthly_payment)
  FROM (SELECT DISTINCT * FROM loan_applications)
), n AS (
  SELECT person_age::DOUBLE AS person_age, person_income::DOUBLE AS person_income,
         person_emp_length::DOUBLE AS person_emp_length, loan_amnt::DOUBLE AS loan_amnt,
         loan_int_rate::DOUBLE AS loan_int_rate, loan_percent_income::DOUBLE AS loan_percent_income,
         cb_person_cred_hist_length::DOUBLE AS cb_person_cred_hist_length, loan_term::DOUBLE AS loan_term,
         monthly_payment::DOUBLE AS monthly_payment, pep_flag::DOUBLE AS pep_flag
  FROM t
), u AS (SELECT * FROM n UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(*))))
SELECT column_name, median(val) AS fill_value, count(*) FILTER (WHERE val IS NULL) AS nulls_filled
FROM u GROUP BY column_name
