-- Most frequent value of each text column (smallest on ties), 'Unknown' when all missing.
WITH t AS (
  SELECT loan_id, person_home_ownership, loan_intent, loan_grade, loan_status, cb_person_default_on_file,
         geo_region, employment_type, industry, collateral_notes
  FROM (SELECT DISTINCT * FROM loan_applications)
), u AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(*)))),
m AS (SELECT column_name, CASE WHEN val IS NULL OR val IN ('', 'n/a', 'N/A', 'null', 'NULL') THEN NULL ELSE val END AS val FROM u),
counts AS (SELECT column_name, val, count(*) AS n FROM m WHERE val IS NOT NULL GROUP BY ALL),
best AS (SELECT column_name, val FROM counts QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, val) = 1)
SELECT c.column_name, coalesce(b.val, 'Unknown') AS fill_value, c.missing AS nulls_filled
FROM (SELECT column_name, count(*) FILTER (WHERE val IS NULL) AS missing FROM m GROUP BY column_name) c
LEFT JOIN best b USING (column_name)
