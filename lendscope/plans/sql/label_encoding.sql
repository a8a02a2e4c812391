-- Integer code of each tape category label in code-point order per column (null is the label 'nan').
WITH t AS (
  SELECT grade, sub_grade, home_ownership, verification_status, purpose, addr_state, emp_length, application_type
  FROM (SELECT DISTINCT * FROM loan_tape)
), u AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (label FOR column_name IN (COLUMNS(*)))),
l AS (SELECT DISTINCT column_name, coalesce(label, 'nan') AS label FROM u)
SELECT column_name, label, CAST(row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS INTEGER) AS code FROM l
