-- Champion against challenger on the same test loans, by comparing every default with every non-default.
WITH latest AS (
    SELECT * FROM model_scores
    WHERE split = 'test' AND score IS NOT NULL AND NOT isnan(score)
    QUALIFY row_number() OVER (PARTITION BY model_name, score_month, loan_id ORDER BY score_id DESC) = 1
), loans AS (
    SELECT a.score_month, a.loan_id, coalesce(a.target, b.target) AS target, a.score AS old, b.score AS new
    FROM latest a JOIN latest b ON a.score_month = b.score_month AND a.loan_id = b.loan_id
    WHERE a.model_name = 'pd_gbt_v1' AND b.model_name = 'pd_scorecard_v2'
      AND coalesce(a.target, b.target) IS NOT NULL AND coalesce(a.target = b.target, true)
), pairs AS (
    SELECT d.score_month, d.loan_id AS d_id, n.loan_id AS n_id,
        CASE WHEN d.old > n.old THEN 1.0 WHEN d.old = n.old THEN 0.5 ELSE 0 END AS old_win,
        CASE WHEN d.new > n.new THEN 1.0 WHEN d.new = n.new THEN 0.5 ELSE 0 END AS new_win
    FROM loans d JOIN loans n ON d.score_month = n.score_month AND d.target = 1 AND n.target <> 1
), by_default AS (
    SELECT score_month, d_id, avg(old_win) AS old_share, avg(new_win) AS new_share FROM pairs GROUP BY ALL
), by_other AS (
    SELECT score_month, n_id, avg(new_win) - avg(old_win) AS gain FROM pairs GROUP BY ALL
), defaults AS (
    SELECT score_month, count(*) AS defaults, avg(old_share) AS auc_champion, avg(new_share) AS auc_challenger, var_samp(new_share - old_share) AS v1
    FROM by_default GROUP BY ALL
), others AS (
    SELECT score_month, count(*) AS others, var_samp(gain) AS v0 FROM by_other GROUP BY ALL
), found AS (
    SELECT score_month, defaults + others AS loans, defaults, auc_champion, auc_challenger,
        auc_challenger - auc_champion AS difference, sqrt(v1 / defaults + v0 / others) AS std_error
    FROM defaults JOIN others USING (score_month) WHERE defaults >= 2 AND others >= 2
)
SELECT *, CASE WHEN difference > 1.96 * std_error THEN 'promote' ELSE 'keep' END AS decision FROM found
