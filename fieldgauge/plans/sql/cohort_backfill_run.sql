-- uses: key_outcomes, cohort_child_trials
SELECT * REPLACE (2022 AS trial_year)
FROM key_outcomes
JOIN (
    SELECT tpt_id_key, string_agg(DISTINCT parent_td, '|' ORDER BY parent_td) AS parent_tds
    FROM cohort_child_trials
    GROUP BY ALL
) USING (tpt_id_key)
