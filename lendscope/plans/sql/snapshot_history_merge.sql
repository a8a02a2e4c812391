-- The newest snapshot day merged into the history of earlier days, with lifecycle dates refreshed.
WITH d AS (SELECT max(snapshot_date) AS day FROM snapshot_feed),
batch AS (
  SELECT f.*, 0 AS stored FROM snapshot_feed f, d WHERE f.snapshot_date = d.day
  QUALIFY row_number() OVER (PARTITION BY f.snapshot_date, f.loan_id ORDER BY f.processing_timestamp DESC) = 1
), hist AS (SELECT f.*, 1 AS stored FROM snapshot_feed f, d WHERE f.snapshot_date < d.day),
merged AS (
  SELECT * FROM (SELECT * FROM batch UNION ALL SELECT * FROM hist)
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, loan_id ORDER BY processing_timestamp DESC, stored DESC) = 1
), derive AS (SELECT count(DISTINCT snapshot_date) >= 2 AS yes FROM merged),
ev AS (
  SELECT loan_id, min(snapshot_date) AS o, min(CASE WHEN status_final = 'Default' THEN snapshot_date END) AS dd,
         min(CASE WHEN status_final = 'Closed' THEN snapshot_date END) AS cc
  FROM merged GROUP BY loan_id
)
SELECT m.snapshot_date, m.loan_id, m.processing_timestamp, m.status_final, m.default_flag, m.risk_score,
       CASE WHEN (SELECT yes FROM derive) THEN ev.o ELSE m.origination_date END AS origination_date,
       CASE WHEN (SELECT yes FROM derive) THEN coalesce(ev.dd, m.default_date) ELSE m.default_date END AS default_date,
       CASE WHEN (SELECT yes FROM derive) THEN coalesce(ev.cc, m.closure_date) ELSE m.closure_date END AS closure_date,
       m.qc_error, m.batch_id
FROM merged m JOIN ev USING (loan_id)
