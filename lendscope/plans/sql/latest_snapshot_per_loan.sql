-- The most recently processed snapshot row per loan and snapshot date, all columns.
SELECT * FROM snapshot_feed
QUALIFY row_number() OVER (PARTITION BY snapshot_date, loan_id ORDER BY processing_timestamp DESC) = 1
