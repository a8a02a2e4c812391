-- Loans, defaults and default rate overall and by age group, income bracket, home ownership, intent and grade.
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
  SELECT *, CASE WHEN person_age IS NULL THEN NULL WHEN person_age <= 25 THEN '18-25' WHEN person_age <= 35 THEN '26-35'
                 WHEN person_age <= 50 THEN '36-50' WHEN person_age <= 65 THEN '51-65' ELSE '65+' END AS age_group,
            CASE WHEN person_income IS NULL THEN NULL WHEN person_income <= 50000 THEN 'Low'
                 WHEN person_income <= 100000 THEN 'Medium' ELSE 'High' END AS income_bracket
  FROM enriched
), long AS (
  SELECT 'overall' AS dimension, CAST(NULL AS VARCHAR) AS value, default_flag FROM b
  UNION ALL SELECT 'age_group', age_group, default_flag FROM b
  UNION ALL SELECT 'income_bracket', income_bracket, default_flag FROM b
  UNION ALL SELECT 'person_home_ownership', person_home_ownership, default_flag FROM b
  UNION ALL SELECT 'loan_intent', loan_intent, default_flag FROM b
  UNION ALL SELECT 'loan_grade', loan_grade, default_flag FROM b
)
SELECT dimension, value, count(*) AS loans, sum(default_flag) AS defaults, avg(default_flag) AS default_rate
FROM long GROUP BY dimension, value
