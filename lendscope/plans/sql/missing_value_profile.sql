-- Missing cells per application column: null, NaN, empty text or the text NULL.
WITH t AS (
  SELECT * REPLACE (CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
                    CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income,
                    CASE WHEN isnan(monthly_payment) THEN NULL ELSE monthly_payment END AS monthly_payment)
  FROM loan_applications
), v AS (SELECT COLUMNS(*)::VARCHAR FROM t),
u AS (SELECT * FROM v UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(*) FILTER (WHERE val IS NULL OR val IN ('', 'NULL')) AS missing,
       100.0 * count(*) FILTER (WHERE val IS NULL OR val IN ('', 'NULL')) / count(*) AS missing_pct,
       100.0 * count(*) FILTER (WHERE val IS NULL OR val IN ('', 'NULL')) / count(*) > 50 AS critical
FROM u GROUP BY column_name
