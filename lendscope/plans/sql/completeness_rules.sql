-- Percentage of non-null values per application column against a minimum of 95 (NaN counts as null).
WITH t AS (
  SELECT * REPLACE (CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
                    CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income,
                    CASE WHEN isnan(monthly_payment) THEN NULL ELSE monthly_payment END AS monthly_payment)
  FROM loan_applications
), v AS (SELECT COLUMNS(*)::VARCHAR FROM t),
u AS (SELECT * FROM v UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(*))))
SELECT column_name, 95.0 AS minimum_pct, 100.0 * count(val) / count(*) AS pct_complete,
       100.0 * count(val) / count(*) >= 95.0 AS passed
FROM u GROUP BY column_name
