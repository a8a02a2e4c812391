-- Affordability, credit-history, FICO, grade and payment features of each tape loan (as of 2025-01-01).
WITH t AS (
  SELECT loan_id, grade,
         coalesce(CAST(try_strptime(earliest_cr_line, '%Y-%m-%d') AS DATE),
                  CAST(try_strptime(earliest_cr_line, '%b-%Y') AS DATE)) AS earliest,
         CASE WHEN isnan(installment) THEN NULL ELSE installment END AS installment,
         CASE WHEN isnan(annual_inc) THEN NULL ELSE annual_inc END AS annual_inc,
         CASE WHEN isnan(revol_bal) THEN NULL ELSE revol_bal END AS revol_bal,
         CASE WHEN isnan(loan_amnt) THEN NULL ELSE loan_amnt END AS loan_amnt,
         CASE WHEN isnan(fico_range_low) THEN NULL ELSE fico_range_low END AS fico_range_low,
         CASE WHEN isnan(fico_range_high) THEN NULL ELSE fico_range_high END AS fico_range_high,
         CASE WHEN isnan(total_pymnt) THEN NULL ELSE total_pymnt END AS total_pymnt,
         CASE WHEN isnan(funded_amnt) THEN NULL ELSE funded_amnt END AS funded_amnt
  FROM (SELECT DISTINCT * FROM loan_tape)
)
SELECT loan_id,
       CASE WHEN annual_inc <> 0 THEN 12 * installment / annual_inc END AS dti_installment,
       revol_bal AS credit_utilization_amount,
       datediff('day', earliest, DATE '2025-01-01') / 365.25 AS credit_history_length,
       CASE WHEN annual_inc <> 0 THEN loan_amnt / annual_inc END AS loan_to_income,
       (fico_range_low + fico_range_high) / 2 AS fico_avg,
       coalesce(grade IN ('E', 'F', 'G'), false) AS high_risk_grade,
       CASE WHEN funded_amnt <> 0 THEN total_pymnt / funded_amnt END AS payment_ratio
FROM t
