-- Typical and stressed exposure at default of every revolving line-month by conversion factor.
WITH f AS (
  SELECT line_id, month_end, current_balance, credit_limit,
         greatest(CASE credit_line_type WHEN 'TARJETA' THEN 0.75 ELSE 0.50 END, 0.20) AS ccf_typical,
         greatest(CASE credit_line_type WHEN 'TARJETA' THEN 0.85 ELSE 0.70 END, 0.20) AS ccf_stressed,
         CASE WHEN current_balance IS NOT NULL THEN greatest(credit_limit - current_balance, 0.0) END AS undrawn
  FROM credit_line_months
)
SELECT line_id, month_end, CAST(ccf_typical AS DOUBLE) AS ccf_typical, CAST(ccf_stressed AS DOUBLE) AS ccf_stressed,
       undrawn, current_balance + ccf_typical * undrawn AS ead_typical,
       current_balance + ccf_stressed * undrawn AS ead_stressed
FROM f
