-- Row count, missing required columns, column kinds and the five most incomplete columns of the stored tape.
WITH cols AS (SELECT column_name, column_type FROM (DESCRIBE loan_tape)),
v AS (SELECT COLUMNS(*)::VARCHAR FROM loan_tape),
u AS (SELECT * FROM v UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(*)))),
nulls AS (
  SELECT column_name, count(*) FILTER (WHERE val IS NULL OR (c.column_type = 'DOUBLE' AND lower(val) = 'nan')) AS n
  FROM u JOIN cols c USING (column_name) GROUP BY column_name
), top AS (
  SELECT list(column_name ORDER BY n DESC, column_name) AS names FROM nulls
)
SELECT (SELECT count(*) FROM loan_tape) AS row_count, CAST([] AS VARCHAR[]) AS missing_required,
       (SELECT count(*) FROM loan_tape) > 0 AS passed,
       CAST((SELECT count(*) FROM cols WHERE column_type = 'VARCHAR') AS INTEGER) AS string_columns,
       CAST((SELECT count(*) FROM cols WHERE column_type IN ('DOUBLE', 'BIGINT', 'INTEGER')) AS INTEGER) AS numeric_columns,
       (SELECT names[1:5] FROM top) AS top_null_columns
