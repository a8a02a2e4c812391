-- One-way ANOVA F of each tape feature across default classes; all 16 are selected.
WITH t AS (
  SELECT CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 1 ELSE 0 END AS y,
         CASE WHEN loan_amnt IS NULL OR isnan(loan_amnt) THEN 0.0 ELSE loan_amnt END AS loan_amnt,
         CASE WHEN funded_amnt IS NULL OR isnan(funded_amnt) THEN 0.0 ELSE funded_amnt END AS funded_amnt,
         CASE WHEN int_rate IS NULL OR isnan(int_rate) THEN 0.0 ELSE int_rate END AS int_rate,
         CASE WHEN installment IS NULL OR isnan(installment) THEN 0.0 ELSE installment END AS installment,
         CASE WHEN annual_inc IS NULL OR isnan(annual_inc) THEN 0.0 ELSE annual_inc END AS annual_inc,
         CASE WHEN dti IS NULL OR isnan(dti) THEN 0.0 ELSE dti END AS dti,
         CASE WHEN fico_range_low IS NULL OR isnan(fico_range_low) THEN 0.0 ELSE fico_range_low END AS fico_range_low,
         CASE WHEN fico_range_high IS NULL OR isnan(fico_range_high) THEN 0.0 ELSE fico_range_high END AS fico_range_high,
         CASE WHEN open_acc IS NULL OR isnan(open_acc) THEN 0.0 ELSE open_acc END AS open_acc,
         CASE WHEN revol_bal IS NULL OR isnan(revol_bal) THEN 0.0 ELSE revol_bal END AS revol_bal,
         CASE WHEN revol_util IS NULL OR isnan(revol_util) THEN 0.0 ELSE revol_util END AS revol_util,
         CASE WHEN total_acc IS NULL OR isnan(total_acc) THEN 0.0 ELSE total_acc END AS total_acc,
         CASE WHEN inq_last_6mths IS NULL OR isnan(inq_last_6mths) THEN 0.0 ELSE inq_last_6mths END AS inq_last_6mths,
         CASE WHEN credit_limit IS NULL OR isnan(credit_limit) THEN 0.0 ELSE credit_limit END AS credit_limit,
         CASE WHEN current_balance IS NULL OR isnan(current_balance) THEN 0.0 ELSE current_balance END AS current_balance,
         CASE WHEN utilization_rate IS NULL OR isnan(utilization_rate) THEN 0.0 ELSE utilization_rate END AS utilization_rate
  FROM (SELECT DISTINCT * FROM loan_tape)
), u AS (SELECT y, feature, x FROM t UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (y))))),
pos AS (SELECT * FROM (VALUES (0, 'loan_amnt'), (1, 'funded_amnt'), (2, 'int_rate'), (3, 'installment'), (4, 'annual_inc'), (5, 'dti'), (6, 'fico_range_low'), (7, 'fico_range_high'), (8, 'open_acc'), (9, 'revol_bal'), (10, 'revol_util'), (11, 'total_acc'), (12, 'inq_last_6mths'), (13, 'credit_limit'), (14, 'current_balance'), (15, 'utilization_rate')) p(position, feature)),
g AS (SELECT feature, y, count(*) AS n, avg(x) AS mean, var_pop(x) AS v FROM u GROUP BY feature, y),
a AS (
  SELECT feature, count(*) AS c, sum(n) AS nn, sum(n * mean) AS tm, sum(n * mean * mean) AS qm, sum(n * v) AS ssw
  FROM g GROUP BY feature
)
SELECT feature,
       CASE WHEN ssw > 0 AND c > 1 AND nn > c THEN ((qm - tm * tm / nn) / (c - 1)) / (ssw / (nn - c)) END AS f_score,
       true AS selected
FROM a
