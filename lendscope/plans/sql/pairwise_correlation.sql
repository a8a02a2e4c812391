-- Pairwise Pearson correlations of six key application variables with |r| above 0.1 (nulls and NaN as 0).
WITH apps AS (
  SELECT * REPLACE (CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
                    CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income,
                    CASE WHEN isnan(monthly_payment) THEN NULL ELSE monthly_payment END AS monthly_payment)
  FROM (SELECT DISTINCT * FROM loan_applications)
), enriched AS (
  SELECT *,
         CASE WHEN loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag,
         CASE loan_grade WHEN 'A' THEN 0.1 WHEN 'B' THEN 0.2 WHEN 'C' THEN 0.3 WHEN 'D' THEN 0.4 WHEN 'E' THEN 0.5
                         WHEN 'F' THEN 0.6 WHEN 'G' THEN 0.7 ELSE 0.4 END AS lgd_estimate,
         loan_amnt AS ead_amount,
         (CASE WHEN cb_person_default_on_file = 'Y' THEN 30.0 ELSE 0.0 END)
           + coalesce(10.0 * (7 - CASE loan_grade WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 WHEN 'D' THEN 3
                                                  WHEN 'E' THEN 4 WHEN 'F' THEN 5 WHEN 'G' THEN 6 END), 0.0)
           + CASE WHEN loan_int_rate IS NULL THEN 0.0 ELSE least(40.0 * loan_int_rate / 23.22, 40.0) END AS risk_score
  FROM apps
)
, b AS (
  SELECT coalesce(CAST(loan_amnt AS DOUBLE), 0) AS loan_amnt, coalesce(CAST(person_income AS DOUBLE), 0) AS person_income,
         coalesce(CAST(person_age AS DOUBLE), 0) AS person_age, coalesce(loan_int_rate, 0) AS loan_int_rate,
         coalesce(loan_percent_income, 0) AS loan_percent_income, coalesce(risk_score, 0) AS risk_score
  FROM enriched
), vars AS (
  SELECT * FROM (VALUES (1, 'loan_amnt'), (2, 'person_income'), (3, 'person_age'), (4, 'loan_int_rate'),
                        (5, 'loan_percent_income'), (6, 'risk_score')) v(i, name)
), long AS (SELECT row_number() OVER () AS rid, * FROM b),
u AS (SELECT rid, name, x FROM long UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE (rid))))),
pairs AS (
  SELECT va.name AS var_a, vb.name AS var_b, ua.x AS xa, ub.x AS xb
  FROM u ua JOIN u ub USING (rid) JOIN vars va ON va.name = ua.name JOIN vars vb ON vb.name = ub.name
  WHERE va.i < vb.i
), r AS (
  SELECT var_a, var_b,
         CASE WHEN var_pop(xa) > 0 AND var_pop(xb) > 0 THEN covar_pop(xa, xb) / (stddev_pop(xa) * stddev_pop(xb)) ELSE 0.0 END AS r
  FROM pairs GROUP BY var_a, var_b
)
SELECT var_a, var_b, r FROM r WHERE abs(r) > 0.1
