-- LGD estimates against realised loss over overlapping 24-month windows, with three benchmarks.
WITH cases AS (
  SELECT *, least(greatest((exposure_at_default - recovered_amount + coalesce(collection_cost, 0)) / exposure_at_default, 0), 1) AS realised
  FROM loan_workouts WHERE lgd_estimate IS NOT NULL AND exposure_at_default > 0
), windows AS (
  SELECT DISTINCT default_month AS m, last_day(default_month - INTERVAL 23 MONTH) AS first_month FROM cases
  WHERE date_diff('month', (SELECT min(default_month) FROM cases), default_month) >= 23
), history AS (
  SELECT m, h.grade, year(h.issue_d) AS vintage, h.realised FROM windows JOIN cases h ON h.closed_month < first_month
), overall AS (SELECT m, avg(realised) AS v FROM history GROUP BY m),
by_grade AS (SELECT m, grade, avg(realised) AS v FROM history GROUP BY m, grade),
by_vintage AS (SELECT m, vintage, avg(realised) AS v FROM history GROUP BY m, vintage),
errors AS (
  SELECT w.m, c.realised, c.lgd_estimate, o.v AS ho, coalesce(g.v, o.v) AS hg, coalesce(y.v, o.v) AS hy
  FROM windows w JOIN cases c ON c.default_month BETWEEN w.first_month AND w.m
  LEFT JOIN overall o ON o.m = w.m
  LEFT JOIN by_grade g ON g.m = w.m AND g.grade IS NOT DISTINCT FROM c.grade
  LEFT JOIN by_vintage y ON y.m = w.m AND y.vintage = year(c.issue_d)
), rows AS (
  SELECT m AS window_end, count(*) AS loans, avg(realised) AS mean_realised, avg(lgd_estimate) AS mean_estimate,
         sqrt(avg(pow(lgd_estimate - realised, 2))) AS e, sqrt(avg(pow(ho - realised, 2))) AS o,
         sqrt(avg(pow(hg - realised, 2))) AS g, sqrt(avg(pow(hy - realised, 2))) AS y
  FROM errors GROUP BY m
)
SELECT *, CASE WHEN o IS NOT NULL THEN e < o AND e < g AND e < y END AS beats_benchmarks FROM rows
