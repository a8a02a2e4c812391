-- Application rows that are incomplete or break a row rule, one row per reason, for batch ETL_20241231_000000.
WITH t AS (
  SELECT * REPLACE (CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
                    CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income,
                    CASE WHEN isnan(monthly_payment) THEN NULL ELSE monthly_payment END AS monthly_payment)
  FROM (SELECT DISTINCT * FROM loan_applications)
), v AS (SELECT COLUMNS(*)::VARCHAR FROM t),
n AS (
  SELECT application_id, bool_or(val IS NULL OR val IN ('', 'n/a', 'N/A', 'null', 'NULL')) AS incomplete
  FROM (SELECT application_id::BIGINT AS application_id, val
        FROM v UNPIVOT INCLUDE NULLS (val FOR k IN (COLUMNS(* EXCLUDE (application_id)))))
  GROUP BY application_id
), reasons AS (
  SELECT n.application_id, 'incomplete' AS reason FROM n WHERE incomplete
  UNION ALL SELECT application_id, 'age' FROM t WHERE NOT (person_age BETWEEN 18 AND 90)
  UNION ALL SELECT application_id, 'income' FROM t WHERE person_income <= 0
  UNION ALL SELECT application_id, 'amount' FROM t WHERE loan_amnt <= 0
  UNION ALL SELECT application_id, 'rate' FROM t WHERE NOT (loan_int_rate BETWEEN 0 AND 60)
)
SELECT application_id, reason, 'ETL_20241231_000000' AS batch_id FROM reasons
