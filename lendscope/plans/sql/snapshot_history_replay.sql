-- The history rebuilt from every daily batch: the latest row per loan and date, with each loan's lifecycle dates.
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
SELECT l.snapshot_date, l.loan_id, l.processing_timestamp, l.status_final,
       CASE WHEN (SELECT yes FROM derive) THEN g.o ELSE g.so END AS origination_date,
       CASE WHEN (SELECT yes FROM derive) THEN coalesce(g.d, g.sd) ELSE g.sd END AS default_date,
       CASE WHEN (SELECT yes FROM derive) THEN coalesce(g.c, g.sc) ELSE g.sc END AS closure_date
FROM latest l JOIN g USING (loan_id)
