-- Applications with a value outside the interquartile fences (k = 1.5) and their outlying columns.
WITH t AS (
  SELECT application_id,
         CAST(person_age AS DOUBLE) AS person_age,
         CAST(person_income AS DOUBLE) AS person_income,
         CAST(person_emp_length AS DOUBLE) AS person_emp_length,
         CAST(loan_amnt AS DOUBLE) AS loan_amnt,
         CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
         CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income,
         CAST(cb_person_cred_hist_length AS DOUBLE) AS cb_person_cred_hist_length
  FROM (SELECT DISTINCT * FROM loan_applications)
), u AS (SELECT application_id, column_name, x FROM t UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE (application_id))))),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM u GROUP BY column_name),
f AS (
  SELECT u.application_id, u.column_name FROM u JOIN q USING (column_name)
  WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)
)
SELECT application_id, list_sort(list(column_name)) AS outlier_columns FROM f GROUP BY application_id
