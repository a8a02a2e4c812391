-- Sanity summary of cleaned applications in long format: default rate with warning, means, population spreads, distinct counts.
WITH apps AS (
  SELECT application_id, loan_status,
         CASE WHEN loan_status IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE loan_status END AS status,
         CASE WHEN person_home_ownership IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE person_home_ownership END AS person_home_ownership,
         CASE WHEN loan_intent IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE loan_intent END AS loan_intent,
         CASE WHEN loan_grade IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE loan_grade END AS loan_grade,
         CASE WHEN cb_person_default_on_file IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE cb_person_default_on_file END
           AS cb_person_default_on_file,
         CAST(loan_amnt AS DOUBLE) AS loan_amnt, CAST(person_income AS DOUBLE) AS person_income,
         CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
         CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income
  FROM (SELECT DISTINCT * FROM loan_applications)
), e AS (
  SELECT *, (CASE WHEN cb_person_default_on_file = 'Y' THEN 30.0 ELSE 0.0 END)
           + coalesce(10.0 * (7 - CASE loan_grade WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 WHEN 'D' THEN 3
                                                  WHEN 'E' THEN 4 WHEN 'F' THEN 5 WHEN 'G' THEN 6 END), 0.0)
           + CASE WHEN loan_int_rate IS NULL THEN 0.0 ELSE least(40.0 * loan_int_rate / 23.22, 40.0) END AS risk_score
  FROM apps
)
, m AS (SELECT * FROM (SELECT loan_amnt, person_income, loan_int_rate, loan_percent_income, risk_score FROM e)
        UNPIVOT (x FOR column_name IN (COLUMNS(*)))),
d AS (SELECT * FROM (SELECT person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file, status AS loan_status FROM e)
        UNPIVOT (v FOR column_name IN (COLUMNS(*)))),
r AS (SELECT count(*) FILTER (WHERE status = 'Default') / count(*) AS rate FROM e)
SELECT 'default_rate' AS metric, 'loan_status' AS column_name, rate AS value, rate < 0.05 OR rate > 0.5 AS warning FROM r
UNION ALL SELECT 'mean', column_name, avg(x), false FROM m GROUP BY column_name
UNION ALL SELECT 'std_pop', column_name, stddev_pop(x), false FROM m GROUP BY column_name
UNION ALL SELECT 'distinct', column_name, CAST(count(DISTINCT v) AS DOUBLE), false FROM d GROUP BY column_name
