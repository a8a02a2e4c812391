-- Tape features dropped for |r| above 0.95 with an earlier feature (pairwise complete rows), with the first such feature.
WITH t AS (
  SELECT row_number() OVER () AS rid,
         CASE WHEN isnan(loan_amnt) THEN NULL ELSE loan_amnt END AS loan_amnt,
         CASE WHEN isnan(funded_amnt) THEN NULL ELSE funded_amnt END AS funded_amnt,
         CASE WHEN isnan(int_rate) THEN NULL ELSE int_rate END AS int_rate,
         CASE WHEN isnan(installment) THEN NULL ELSE installment END AS installment,
         CASE WHEN isnan(annual_inc) THEN NULL ELSE annual_inc END AS annual_inc,
         CASE WHEN isnan(dti) THEN NULL ELSE dti END AS dti,
         CASE WHEN isnan(fico_range_low) THEN NULL ELSE fico_range_low END AS fico_range_low,
         CASE WHEN isnan(fico_range_high) THEN NULL ELSE fico_range_high END AS fico_range_high,
         CASE WHEN isnan(open_acc) THEN NULL ELSE open_acc END AS open_acc,
         CASE WHEN isnan(revol_bal) THEN NULL ELSE revol_bal END AS revol_bal,
         CASE WHEN isnan(revol_util) THEN NULL ELSE revol_util END AS revol_util,
         CASE WHEN isnan(total_acc) THEN NULL ELSE total_acc END AS total_acc,
         CASE WHEN isnan(inq_last_6mths) THEN NULL ELSE inq_last_6mths END AS inq_last_6mths,
         CASE WHEN isnan(credit_limit) THEN NULL ELSE credit_limit END AS credit_limit,
         CASE WHEN isnan(current_balance) THEN NULL ELSE current_balance END AS current_balance,
         CASE WHEN isnan(utilization_rate) THEN NULL ELSE utilization_rate END AS utilization_rate
  FROM (SELECT DISTINCT * FROM loan_tape)
), u AS (SELECT rid, feature, x FROM t UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (rid))))),
pos AS (SELECT * FROM (VALUES (0, 'loan_amnt'), (1, 'funded_amnt'), (2, 'int_rate'), (3, 'installment'), (4, 'annual_inc'), (5, 'dti'), (6, 'fico_range_low'), (7, 'fico_range_high'), (8, 'open_acc'), (9, 'revol_bal'), (10, 'revol_util'), (11, 'total_acc'), (12, 'inq_last_6mths'), (13, 'credit_limit'), (14, 'current_balance'), (15, 'utilization_rate')) p(position, feature)),
pairs AS (
  SELECT pa.position AS pos_a, pa.feature AS var_a, pb.feature AS var_b, ua.x AS xa, ub.x AS xb
  FROM u ua JOIN u ub USING (rid) JOIN pos pa ON pa.feature = ua.feature JOIN pos pb ON pb.feature = ub.feature
  WHERE pa.position < pb.position
), r AS (
  SELECT pos_a, var_a, var_b,
         CASE WHEN count(*) >= 2 AND var_pop(xa) > 0 AND var_pop(xb) > 0
              THEN covar_pop(xa, xb) / (stddev_pop(xa) * stddev_pop(xb)) END AS r
  FROM pairs GROUP BY pos_a, var_a, var_b
), hits AS (SELECT var_b AS feature, arg_min(var_a, pos_a) AS correlated_with FROM r WHERE abs(r) > 0.95 GROUP BY var_b)
SELECT pos.feature, CAST(pos.position AS INTEGER) AS position, hits.correlated_with IS NULL AS kept, hits.correlated_with
FROM pos LEFT JOIN hits USING (feature)
