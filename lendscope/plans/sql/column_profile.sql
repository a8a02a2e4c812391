-- Type, counts, distinct values and numeric min, max and mean of every application column.
SELECT column_name, data_type, row_count, CAST(column_count AS INTEGER) AS column_count, non_null, distinct_values,
       min_value, max_value, mean_value
FROM (
  SELECT 'application_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(application_id) AS non_null, count(DISTINCT application_id) AS distinct_values, CAST(min(application_id) AS DOUBLE), CAST(max(application_id) AS DOUBLE), avg(application_id)
  FROM loan_applications
  UNION ALL
  SELECT 'loan_id' AS column_name, 'string' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(loan_id) AS non_null, count(DISTINCT loan_id) AS distinct_values, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM loan_applications
  UNION ALL
  SELECT 'received_at' AS column_name, 'timestamp' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(received_at) AS non_null, count(DISTINCT received_at) AS distinct_values, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM loan_applications
  UNION ALL
  SELECT 'person_age' AS column_name, 'int' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(person_age) AS non_null, count(DISTINCT person_age) AS distinct_values, CAST(min(person_age) AS DOUBLE), CAST(max(person_age) AS DOUBLE), avg(person_age)
  FROM loan_applications
  UNION ALL
  SELECT 'person_income' AS column_name, 'bigint' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(person_income) AS non_null, count(DISTINCT person_income) AS distinct_values, CAST(min(person_income) AS DOUBLE), CAST(max(person_income) AS DOUBLE), avg(person_income)
  FROM loan_applications
  UNION ALL
  SELECT 'person_home_ownership' AS column_name, 'string' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(person_home_ownership) AS non_null, count(DISTINCT person_home_ownership) AS distinct_values, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM loan_applications
  UNION ALL
  SELECT 'person_emp_length' AS column_name, 'int' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(person_emp_length) AS non_null, count(DISTINCT person_emp_length) AS distinct_values, CAST(min(person_emp_length) AS DOUBLE), CAST(max(person_emp_length) AS DOUBLE), avg(person_emp_length)
  FROM loan_applications
  UNION ALL
  SELECT 'loan_intent' AS column_name, 'string' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(loan_intent) AS non_null, count(DISTINCT loan_intent) AS distinct_values, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM loan_applications
  UNION ALL
  SELECT 'loan_grade' AS column_name, 'string' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(loan_grade) AS non_null, count(DISTINCT loan_grade) AS distinct_values, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM loan_applications
  UNION ALL
  SELECT 'loan_amnt' AS column_name, 'bigint' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(loan_amnt) AS non_null, count(DISTINCT loan_amnt) AS distinct_values, CAST(min(loan_amnt) AS DOUBLE), CAST(max(loan_amnt) AS DOUBLE), avg(loan_amnt)
  FROM loan_applications
  UNION ALL
  SELECT 'loan_int_rate' AS column_name, 'double' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(loan_int_rate) AS non_null, count(DISTINCT loan_int_rate) AS distinct_values, CAST(min(CASE WHEN NOT isnan(loan_int_rate) THEN loan_int_rate END) AS DOUBLE), CAST(max(CASE WHEN NOT isnan(loan_int_rate) THEN loan_int_rate END) AS DOUBLE), avg(CASE WHEN NOT isnan(loan_int_rate) THEN loan_int_rate END)
  FROM loan_applications
  UNION ALL
  SELECT 'loan_status' AS column_name, 'string' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(loan_status) AS non_null, count(DISTINCT loan_status) AS distinct_values, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM loan_applications
  UNION ALL
  SELECT 'loan_percent_income' AS column_name, 'double' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(loan_percent_income) AS non_null, count(DISTINCT loan_percent_income) AS distinct_values, CAST(min(CASE WHEN NOT isnan(loan_percent_income) THEN loan_percent_income END) AS DOUBLE), CAST(max(CASE WHEN NOT isnan(loan_percent_income) THEN loan_percent_income END) AS DOUBLE), avg(CASE WHEN NOT isnan(loan_percent_income) THEN loan_percent_income END)
  FROM loan_applications
  UNION ALL
  SELECT 'cb_person_default_on_file' AS column_name, 'string' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(cb_person_default_on_file) AS non_null, count(DISTINCT cb_person_default_on_file) AS distinct_values, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM loan_applications
  UNION ALL
  SELECT 'cb_person_cred_hist_length' AS column_name, 'int' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(cb_person_cred_hist_length) AS non_null, count(DISTINCT cb_person_cred_hist_length) AS distinct_values, CAST(min(cb_person_cred_hist_length) AS DOUBLE), CAST(max(cb_person_cred_hist_length) AS DOUBLE), avg(cb_person_cred_hist_length)
  FROM loan_applications
  UNION ALL
  SELECT 'loan_term' AS column_name, 'int' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(loan_term) AS non_null, count(DISTINCT loan_term) AS distinct_values, CAST(min(loan_term) AS DOUBLE), CAST(max(loan_term) AS DOUBLE), avg(loan_term)
  FROM loan_applications
  UNION ALL
  SELECT 'monthly_payment' AS column_name, 'double' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(monthly_payment) AS non_null, count(DISTINCT monthly_payment) AS distinct_values, CAST(min(CASE WHEN NOT isnan(monthly_payment) THEN monthly_payment END) AS DOUBLE), CAST(max(CASE WHEN NOT isnan(monthly_payment) THEN monthly_payment END) AS DOUBLE), avg(CASE WHEN NOT isnan(monthly_payment) THEN monthly_payment END)
  FROM loan_applications
  UNION ALL
  SELECT 'geo_region' AS column_name, 'string' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(geo_region) AS non_null, count(DISTINCT geo_region) AS distinct_values, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM loan_applications
  UNION ALL
  SELECT 'employment_type' AS column_name, 'string' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(employment_type) AS non_null, count(DISTINCT employment_type) AS distinct_values, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM loan_applications
  UNION ALL
  SELECT 'industry' AS column_name, 'string' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(industry) AS non_null, count(DISTINCT industry) AS distinct_values, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM loan_applications
  UNION ALL
  SELECT 'pep_flag' AS column_name, 'int' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(pep_flag) AS non_null, count(DISTINCT pep_flag) AS distinct_values, CAST(min(pep_flag) AS DOUBLE), CAST(max(pep_flag) AS DOUBLE), avg(pep_flag)
  FROM loan_applications
  UNION ALL
  SELECT 'collateral_notes' AS column_name, 'string' AS data_type, count(*) AS row_count, 22 AS column_count,
         count(collateral_notes) AS non_null, count(DISTINCT collateral_notes) AS distinct_values, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM loan_applications
) p(column_name, data_type, row_count, column_count, non_null, distinct_values, min_value, max_value, mean_value)
