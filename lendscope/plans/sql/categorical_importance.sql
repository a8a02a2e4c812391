-- The ten low-cardinality text columns whose values' default rates differ most from the overall rate.
WITH apps AS (
  SELECT * REPLACE (
    CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
    CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income,
    CASE WHEN isnan(monthly_payment) THEN NULL ELSE monthly_payment END AS monthly_payment,
    CASE WHEN loan_id IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE loan_id END AS loan_id,
    CASE WHEN person_home_ownership IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE person_home_ownership END AS person_home_ownership,
    CASE WHEN loan_intent IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE loan_intent END AS loan_intent,
    CASE WHEN loan_grade IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE loan_grade END AS loan_grade,
    CASE WHEN loan_status IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE loan_status END AS loan_status,
    CASE WHEN cb_person_default_on_file IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE cb_person_default_on_file END AS cb_person_default_on_file,
    CASE WHEN geo_region IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE geo_region END AS geo_region,
    CASE WHEN employment_type IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE employment_type END AS employment_type,
    CASE WHEN industry IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE industry END AS industry,
    CASE WHEN collateral_notes IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE collateral_notes END AS collateral_notes)
  FROM (SELECT DISTINCT * FROM loan_applications)
), enriched AS (
  SELECT *, CASE WHEN loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag,
         CASE WHEN person_age IS NULL THEN NULL WHEN person_age <= 25 THEN '18-25' WHEN person_age <= 35 THEN '26-35'
              WHEN person_age <= 50 THEN '36-50' WHEN person_age <= 65 THEN '51-65' ELSE '65+' END AS age_group,
         CASE WHEN person_income IS NULL THEN NULL WHEN person_income <= 50000 THEN 'Low'
              WHEN person_income <= 100000 THEN 'Medium' ELSE 'High' END AS income_bracket
  FROM apps
)
, t AS (
  SELECT default_flag, loan_id, person_home_ownership, loan_intent, loan_grade, loan_status, cb_person_default_on_file,
         geo_region, employment_type, industry, collateral_notes, age_group, income_bracket
  FROM enriched
), u AS (SELECT * FROM t UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (default_flag))))),
o AS (SELECT avg(default_flag) AS overall FROM enriched),
v AS (SELECT column_name, value, count(*) AS n, sum(default_flag) AS d FROM u GROUP BY ALL),
s AS (
  SELECT column_name, count(*) AS k, sum(n * pow(d / n - (SELECT overall FROM o), 2)) / sum(n) AS importance
  FROM v GROUP BY column_name
)
SELECT column_name, importance, CAST(rank AS INTEGER) AS rank FROM (
  SELECT column_name, importance, row_number() OVER (ORDER BY importance DESC, column_name) AS rank FROM s WHERE k <= 20)
WHERE rank <= 10
