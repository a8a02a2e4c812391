-- Application measures left after pruning collinear ones (|r| > 0.9), the ten most correlated with default.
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
, t AS (
  SELECT row_number() OVER () AS rid, CAST(default_flag AS DOUBLE) AS y,
         CAST(person_age AS DOUBLE) AS person_age,
         CAST(person_income AS DOUBLE) AS person_income,
         CAST(person_emp_length AS DOUBLE) AS person_emp_length,
         CAST(loan_amnt AS DOUBLE) AS loan_amnt,
         CAST(loan_int_rate AS DOUBLE) AS loan_int_rate,
         CAST(loan_percent_income AS DOUBLE) AS loan_percent_income,
         CAST(cb_person_cred_hist_length AS DOUBLE) AS cb_person_cred_hist_length,
         CAST(loan_term AS DOUBLE) AS loan_term,
         CAST(monthly_payment AS DOUBLE) AS monthly_payment,
         CAST(pep_flag AS DOUBLE) AS pep_flag,
         CAST(lgd_estimate AS DOUBLE) AS lgd_estimate,
         CAST(ead_amount AS DOUBLE) AS ead_amount,
         CAST(risk_score AS DOUBLE) AS risk_score
  FROM enriched
), u AS (SELECT rid, y, feature, x FROM t UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (rid, y))))),
pos AS (SELECT * FROM (VALUES (0, 'person_age'), (1, 'person_income'), (2, 'person_emp_length'), (3, 'loan_amnt'), (4, 'loan_int_rate'), (5, 'loan_percent_income'), (6, 'cb_person_cred_hist_length'), (7, 'loan_term'), (8, 'monthly_payment'), (9, 'pep_flag'), (10, 'lgd_estimate'), (11, 'ead_amount'), (12, 'risk_score')) p(position, feature)),
pairs AS (
  SELECT pa.position AS pos_a, pa.feature AS var_a, pb.feature AS var_b, ua.x AS xa, ub.x AS xb
  FROM u ua JOIN u ub USING (rid) JOIN pos pa ON pa.feature = ua.feature JOIN pos pb ON pb.feature = ub.feature
  WHERE pa.position < pb.position
), r AS (
  SELECT var_a, var_b,
         CASE WHEN count(*) >= 2 AND var_pop(xa) > 0 AND var_pop(xb) > 0
              THEN covar_pop(xa, xb) / (stddev_pop(xa) * stddev_pop(xb)) END AS r
  FROM pairs GROUP BY var_a, var_b
), dropped AS (SELECT DISTINCT var_b AS feature FROM r WHERE abs(r) > 0.9),
ry AS (
  SELECT feature, CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
                       THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r
  FROM u GROUP BY feature
), ranked AS (
  SELECT feature, r, row_number() OVER (ORDER BY abs(r) DESC, feature) AS rank
  FROM ry WHERE r IS NOT NULL AND feature NOT IN (SELECT feature FROM dropped)
)
SELECT feature, r, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
