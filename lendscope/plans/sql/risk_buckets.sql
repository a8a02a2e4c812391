-- Risk, DTI and employment buckets, grade ordinal and risk segment of each application.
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
SELECT application_id,
       CASE WHEN risk_score < 40 THEN 'Low' WHEN risk_score < 70 THEN 'Medium' ELSE 'High' END AS risk_bucket,
       CASE WHEN loan_percent_income IS NULL THEN 'Desconocido' WHEN loan_percent_income <= 0.2 THEN '<=0.2'
            WHEN loan_percent_income <= 0.4 THEN '0.2-0.4' WHEN loan_percent_income <= 0.6 THEN '0.4-0.6'
            ELSE '>0.6' END AS dti_bucket,
       CASE WHEN person_emp_length IS NULL THEN 'Desconocido' WHEN person_emp_length <= 1 THEN '0-1'
            WHEN person_emp_length <= 5 THEN '2-5' WHEN person_emp_length <= 10 THEN '6-10' ELSE '>10' END
         AS emp_length_bucket,
       CAST(CASE loan_grade WHEN 'A' THEN 7 WHEN 'B' THEN 6 WHEN 'C' THEN 5 WHEN 'D' THEN 4 WHEN 'E' THEN 3
                            WHEN 'F' THEN 2 WHEN 'G' THEN 1 END AS INTEGER) AS grade_numeric,
       CASE WHEN risk_score <= 50 THEN 'Bajo Riesgo' WHEN risk_score <= 75 THEN 'Riesgo Medio'
            WHEN risk_score <= 100 THEN 'Alto Riesgo' ELSE 'Riesgo Extremo' END AS risk_segment
FROM enriched
