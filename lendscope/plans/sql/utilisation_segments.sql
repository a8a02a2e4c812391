-- Revolving lines per month, utilisation segment and account-age segment.
SELECT month_end,
       CASE WHEN utilization_rate IS NULL OR isnan(utilization_rate) THEN 'unknown'
            WHEN utilization_rate > 0.8 THEN 'high_utilizers'
            WHEN utilization_rate >= 0.2 THEN 'moderate_utilizers'
            ELSE 'low_utilizers' END AS utilisation_segment,
       CASE WHEN months_since_origination < 12 THEN 'new_accounts'
            WHEN months_since_origination > 24 THEN 'seasoned_accounts'
            ELSE 'other' END AS age_segment,
       count(*) AS lines, sum(credit_limit) AS total_limit, sum(current_balance) AS total_balance,
       avg(utilization_rate) AS mean_utilisation, CAST(sum(defaulted) AS BIGINT) AS defaults
FROM credit_line_months
GROUP BY ALL
