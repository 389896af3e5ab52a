-- uses: stale_results
SELECT substr(parent.tpt_id_key, 10, 12) AS suffix, parent.field_year,
       count(DISTINCT parent.tpt_id_key) AS n_parents,
       count(DISTINCT trial.tpt_id_key) AS n_trials,
       count(DISTINCT trial.tpt_id_key) FILTER (trial.tpt_id_key NOT IN (SELECT tpt_id_key FROM stored_results))
           AS n_never_stored,
       count(DISTINCT trial.tpt_id_key)
           FILTER (trial.tpt_id_key IN (SELECT tpt_id_key FROM stale_results WHERE state = 'stale')) AS n_stale
FROM field_testing parent
JOIN master_code ON code_id = parent.status_code_id
LEFT JOIN td_reference link ON td_key = parent.tpt_id_key
LEFT JOIN field_testing trial ON trial.field_testing_id = link.field_testing_id AND trial.field_testing_type = '3'
WHERE parent.field_testing_type = '1' AND code_value IN ('0', '1')
  AND parent.tpt_id_key IS NOT NULL AND parent.field_year IS NOT NULL
GROUP BY 1, 2
