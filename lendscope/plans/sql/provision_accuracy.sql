-- Provisions held at default against final losses, per default quarter and grade.
WITH losses AS (
  SELECT year(default_month) || '-Q' || quarter(default_month) AS quarter, grade, exposure_at_default AS ead, coalesce(provision_held, 0) AS held,
         greatest(exposure_at_default - recovered_amount + coalesce(collection_cost, 0), 0) AS loss
  FROM loan_workouts
)
SELECT quarter, grade, count(*) AS loans, sum(ead) AS exposure, sum(held) AS provisions, sum(loss) AS actual_loss,
       100.0 * sum(held) / nullif(sum(loss), 0) AS coverage_pct, sum(CASE WHEN loss > held THEN loss - held ELSE 0 END) AS shortfall,
       sum(CASE WHEN loss > held THEN 0 ELSE held - loss END) AS surplus
FROM losses GROUP BY quarter, grade
