-- Default flag, observed loss and loss rate, and observed exposure and its ratio per tape loan.
WITH t AS (
  SELECT loan_id, loan_status,
         CASE WHEN isnan(funded_amnt) THEN NULL ELSE funded_amnt END AS funded,
         CASE WHEN isnan(total_rec_prncp) THEN NULL ELSE total_rec_prncp END AS prncp,
         CASE WHEN isnan(recoveries) THEN NULL ELSE recoveries END AS rec,
         CASE WHEN isnan(out_prncp) THEN NULL ELSE out_prncp END AS outp
  FROM (SELECT DISTINCT * FROM loan_tape)
), f AS (
  SELECT *, CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 1 ELSE 0 END AS default_flag,
         funded - prncp - rec AS loss_amount
  FROM t
)
SELECT loan_id, default_flag, loss_amount,
       CASE WHEN default_flag = 1 AND funded <> 0 AND loss_amount IS NOT NULL
            THEN least(greatest(loss_amount / funded, 0.0), 1.0) END AS loss_rate,
       outp AS ead_amount, CASE WHEN funded <> 0 THEN outp / funded END AS ead_ratio
FROM f
