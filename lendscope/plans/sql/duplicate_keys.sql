-- Snapshot keys that occur more than once, with extra rows and first and last processing times.
SELECT loan_id, snapshot_date, count(*) AS occurrences, count(*) - 1 AS extra_rows,
       min(processing_timestamp) AS first_processed, max(processing_timestamp) AS last_processed
FROM snapshot_feed GROUP BY loan_id, snapshot_date HAVING count(*) > 1
