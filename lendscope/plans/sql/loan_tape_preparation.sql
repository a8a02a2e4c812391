-- The prepared loan tape: parsed dates, clean status and observed default, loss and exposure targets.
WITH t AS (
  SELECT loan_id, loan_status, coalesce(CAST(try_strptime(CASE WHEN issue_d IN ('', 'n/a', 'N/A', 'null', 'NaN') THEN NULL ELSE issue_d END, '%Y-%m-%d') AS DATE), CAST(try_strptime(CASE WHEN issue_d IN ('', 'n/a', 'N/A', 'null', 'NaN') THEN NULL ELSE issue_d END, '%b-%Y') AS DATE)) AS issue_d, coalesce(CAST(try_strptime(CASE WHEN earliest_cr_line IN ('', 'n/a', 'N/A', 'null', 'NaN') THEN NULL ELSE earliest_cr_line END, '%Y-%m-%d') AS DATE), CAST(try_strptime(CASE WHEN earliest_cr_line IN ('', 'n/a', 'N/A', 'null', 'NaN') THEN NULL ELSE earliest_cr_line END, '%b-%Y') AS DATE)) AS earliest_cr_line,
         CASE WHEN isnan(funded_amnt) THEN NULL ELSE funded_amnt END AS funded,
         CASE WHEN isnan(total_rec_prncp) THEN NULL ELSE total_rec_prncp END AS prncp,
         CASE WHEN isnan(recoveries) THEN NULL ELSE recoveries END AS rec,
         CASE WHEN isnan(out_prncp) THEN NULL ELSE out_prncp END AS outp
  FROM (SELECT DISTINCT * FROM loan_tape)
), c AS (
  SELECT *, CASE WHEN loan_status = 'Fully Paid' THEN 'Paid'
                 WHEN loan_status IN ('Current', 'In Grace Period', 'Issued') THEN 'Current'
                 WHEN loan_status IN ('Charged Off', 'Default') THEN 'Default'
                 WHEN loan_status IN ('Late (16-30 days)', 'Late (31-120 days)') THEN 'Late'
                 ELSE 'Other' END AS loan_status_clean,
         funded - prncp - rec AS loss_amount
  FROM t
)
SELECT loan_id, issue_d, earliest_cr_line, loan_status_clean,
       CASE WHEN loan_status_clean = 'Default' THEN 1 ELSE 0 END AS default_flag, loss_amount,
       CASE WHEN loan_status_clean = 'Default' AND funded <> 0 AND loss_amount IS NOT NULL
            THEN least(greatest(loss_amount / funded, 0.0), 1.0) END AS loss_rate,
       outp AS ead_amount, CASE WHEN funded <> 0 THEN outp / funded END AS ead_ratio
FROM c
