-- Values outside each categorical column's permitted list, nulls included.
WITH t AS (SELECT * FROM loan_applications),
r AS (
  SELECT 'person_home_ownership' AS column_name,
         count(*) FILTER (WHERE coalesce(person_home_ownership NOT IN ('RENT', 'OWN', 'MORTGAGE', 'OTHER'), true)) AS violations FROM t
  UNION ALL SELECT 'loan_intent', count(*) FILTER (WHERE coalesce(loan_intent NOT IN
         ('PERSONAL', 'EDUCATION', 'MEDICAL', 'VENTURE', 'HOMEIMPROVEMENT', 'DEBTCONSOLIDATION'), true)) FROM t
  UNION ALL SELECT 'loan_grade', count(*) FILTER (WHERE coalesce(loan_grade NOT IN ('A', 'B', 'C', 'D', 'E', 'F', 'G'), true)) FROM t
  UNION ALL SELECT 'loan_status', count(*) FILTER (WHERE coalesce(loan_status NOT IN ('Default', 'Non Default'), true)) FROM t
  UNION ALL SELECT 'cb_person_default_on_file', count(*) FILTER (WHERE coalesce(cb_person_default_on_file NOT IN ('Y', 'N'), true)) FROM t
)
SELECT column_name, violations, violations = 0 AS passed FROM r
