-- Columns that may hold the target: the five most frequent values of text or low-cardinality ones, the range of others.
-- In the applications table the candidates are loan_status and cb_person_default_on_file, both text.
WITH u AS (SELECT * FROM (SELECT loan_status, cb_person_default_on_file FROM loan_applications)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
c AS (SELECT column_name, value, count(*) AS count FROM u GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) AS rank FROM c)
SELECT column_name, 'top' AS kind, CAST(rank AS INTEGER) AS rank, value, count,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM r WHERE rank <= 5
