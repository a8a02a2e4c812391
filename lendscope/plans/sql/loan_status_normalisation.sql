-- Raw loan status of each tape loan and its clean class.
SELECT DISTINCT loan_id, loan_status,
       CASE WHEN loan_status = 'Fully Paid' THEN 'Paid'
            WHEN loan_status IN ('Current', 'In Grace Period', 'Issued') THEN 'Current'
            WHEN loan_status IN ('Charged Off', 'Default') THEN 'Default'
            WHEN loan_status IN ('Late (16-30 days)', 'Late (31-120 days)') THEN 'Late'
            ELSE 'Other' END AS loan_status_clean
FROM loan_tape
