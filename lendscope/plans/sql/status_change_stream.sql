-- Dates on which a loan's status differs from that at its previous snapshot, by the latest processed rows.
WITH latest AS (
    SELECT loan_id, snapshot_date, status_final FROM snapshot_feed
    WHERE loan_id IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY processing_timestamp DESC NULLS LAST, status_final DESC NULLS LAST) = 1
), compared AS (
    SELECT *, lag(status_final) OVER loan AS previous_status, row_number() OVER loan AS n
    FROM latest WINDOW loan AS (PARTITION BY loan_id ORDER BY snapshot_date)
), changes AS (
    SELECT * FROM compared WHERE n = 1 OR status_final IS DISTINCT FROM previous_status
)
SELECT loan_id, snapshot_date, previous_status, status_final,
    CAST(snapshot_date - lag(snapshot_date) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS INTEGER) AS days_in_previous
FROM changes
