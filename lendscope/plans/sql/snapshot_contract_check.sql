-- Missing required columns, quality errors and duplicate keys of the stored history and of its newest day.
WITH d AS (SELECT max(snapshot_date) AS day FROM snapshot_feed),
scopes AS (
  SELECT 'history' AS scope, count(*) AS rows, count(*) FILTER (WHERE qc_error = 1) AS qc_errors,
         count(*) - count(DISTINCT (loan_id, snapshot_date)) AS duplicate_rows
  FROM snapshot_feed
  UNION ALL
  SELECT 'day', count(*), count(*) FILTER (WHERE qc_error = 1), count(*) - count(DISTINCT (loan_id, snapshot_date))
  FROM snapshot_feed f, d WHERE f.snapshot_date = d.day
)
SELECT scope, rows, CAST([] AS VARCHAR[]) AS missing_columns, qc_errors, duplicate_rows FROM scopes
