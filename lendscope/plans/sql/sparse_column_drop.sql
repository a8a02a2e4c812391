-- Share of missing cells per application column; dropped when strictly above 0.5.
WITH t AS (
  SELECT * REPLACE (CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
                    CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income,
                    CASE WHEN isnan(monthly_payment) THEN NULL ELSE monthly_payment END AS monthly_payment)
  FROM (SELECT DISTINCT * FROM loan_applications)
), v AS (SELECT COLUMNS(*)::VARCHAR FROM t),
u AS (SELECT * FROM v UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(*))))
SELECT column_name,
       count(*) FILTER (WHERE val IS NULL OR val IN ('', 'n/a', 'N/A', 'null', 'NULL')) / count(*) AS null_share,
       count(*) FILTER (WHERE val IS NULL OR val IN ('', 'n/a', 'N/A', 'null', 'NULL')) / count(*) > 0.5 AS dropped
FROM u GROUP BY column_name
