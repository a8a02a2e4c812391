-- The 18 row checks of every snapshot row, with the failing check numbers and a qc_error flag.
-- The as-of date is the newest snapshot date; the score range comes from the stored scores' scale.
WITH a AS (
  SELECT max(risk_score) AS mx,
         count(*) FILTER (WHERE risk_score IS NOT NULL AND NOT (risk_score BETWEEN 250 AND 900)) AS outside,
         max(snapshot_date) AS as_of
  FROM snapshot_feed
), rng AS (
  SELECT as_of, CASE WHEN mx <= 150 THEN 0.0 WHEN mx IS NOT NULL AND outside = 0 THEN 250.0 END AS lo,
         CASE WHEN mx <= 150 THEN 150.0 WHEN mx IS NOT NULL AND outside = 0 THEN 900.0 END AS hi
  FROM a
), c AS (
  SELECT f.loan_id, f.snapshot_date, f.processing_timestamp, [
    CASE WHEN NOT coalesce(default_flag IN (0, 1), false) THEN 1 END,
    CASE WHEN NOT coalesce(loan_amnt > 0, false) THEN 2 END,
    CASE WHEN NOT coalesce(loan_int_rate BETWEEN 0 AND 60, false) THEN 3 END,
    CASE WHEN NOT coalesce(person_age BETWEEN 18 AND 90, false) THEN 4 END,
    CASE WHEN NOT coalesce(person_income > 0, false) THEN 5 END,
    CASE WHEN debt_to_income_ratio IS NOT NULL AND NOT coalesce(debt_to_income_ratio BETWEEN 0 AND 100, true) THEN 6 END,
    CASE WHEN loan_to_income_ratio IS NOT NULL AND NOT coalesce(loan_to_income_ratio BETWEEN 0 AND 1.5, true) THEN 7 END,
    CASE WHEN person_emp_length IS NOT NULL AND NOT coalesce(person_emp_length >= 0, true) THEN 8 END,
    CASE WHEN risk_score IS NOT NULL AND r.lo IS NOT NULL AND NOT coalesce(risk_score BETWEEN r.lo AND r.hi, true) THEN 9 END,
    CASE WHEN loan_term_est IS NOT NULL AND NOT coalesce(loan_term_est BETWEEN 6 AND 120, true) THEN 10 END,
    CASE WHEN coalesce(default_flag = 1 AND default_date IS NULL, false) THEN 11 END,
    CASE WHEN coalesce(default_flag = 0 AND default_date IS NOT NULL, false) THEN 12 END,
    CASE WHEN coalesce(snapshot_date > r.as_of, false) THEN 13 END,
    CASE WHEN snapshot_date IS NULL THEN 14 END,
    CASE WHEN NOT coalesce(CAST(timezone('UTC', processing_timestamp) AS DATE) = snapshot_date, false) THEN 15 END,
    CASE WHEN NOT coalesce(regexp_full_match(batch_id, 'ETL_[0-9]{8}_[0-9]{6}'), false) THEN 16 END,
    CASE WHEN NOT coalesce(data_version = '1.0', false) THEN 17 END,
    CASE WHEN NOT coalesce(source_file IS NOT NULL AND source_file <> '', false) THEN 18 END
  ] AS checks
  FROM snapshot_feed f, rng r
)
SELECT loan_id, snapshot_date, processing_timestamp,
       CAST(list_filter(checks, lambda x: x IS NOT NULL) AS INTEGER[]) AS failed_checks,
       CASE WHEN len(list_filter(checks, lambda x: x IS NOT NULL)) > 0 THEN 1 ELSE 0 END AS qc_error_calc
FROM c
