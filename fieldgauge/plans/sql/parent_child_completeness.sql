-- uses: scores
SELECT parent_td, p.score AS parent_score, count(*) AS n_trials, count(t.score) AS n_scored,
       count(*) FILTER (t.score = 100) AS n_complete, avg(t.score) AS mean_trial_score,
       first(trial ORDER BY t.score, trial) FILTER (t.score IS NOT NULL) AS worst_trial
FROM (
    SELECT DISTINCT td_key AS parent_td, tpt_id_key AS trial
    FROM field_testing JOIN td_reference USING (field_testing_id)
    WHERE field_testing_type = '3' AND td_key IS NOT NULL AND tpt_id_key IS NOT NULL
)
LEFT JOIN scores t ON t.tpt_id_key = trial AND t.rule_name = 'TrialCompleteness'
LEFT JOIN scores p ON p.tpt_id_key = parent_td AND p.rule_name = 'TDCompleteness_1'
GROUP BY ALL
