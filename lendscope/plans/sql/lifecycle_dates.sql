-- Each loan's origination, first default and first closure dates from the latest snapshot rows.
WITH latest AS (
  SELECT * FROM snapshot_feed
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, loan_id ORDER BY processing_timestamp DESC) = 1
), derive AS (SELECT count(DISTINCT snapshot_date) >= 2 AS yes FROM latest),
g AS (
  SELECT loan_id, min(snapshot_date) AS o,
         min(CASE WHEN status_final = 'Default' THEN snapshot_date END) AS d,
         min(CASE WHEN status_final = 'Closed' THEN snapshot_date END) AS c,
         min(origination_date) AS so, min(default_date) AS sd, min(closure_date) AS sc
  FROM latest GROUP BY loan_id
)
SELECT loan_id,
       CASE WHEN (SELECT yes FROM derive) THEN o ELSE so END AS origination_date,
       CASE WHEN (SELECT yes FROM derive) THEN coalesce(d, sd) ELSE sd END AS default_date,
       CASE WHEN (SELECT yes FROM derive) THEN coalesce(c, sc) ELSE sc END AS closure_date
FROM g
