-- The state the streaming upsert converges to: the latest processed row per loan and date.
SELECT snapshot_date, loan_id, processing_timestamp, status_final, risk_score FROM snapshot_feed
QUALIFY row_number() OVER (PARTITION BY snapshot_date, loan_id ORDER BY processing_timestamp DESC) = 1
