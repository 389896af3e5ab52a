-- uses: outcome_ledger
SELECT r.run_id, attempt, state, count(DISTINCT tpt_id_key) AS n_keys,
       count(*) FILTER (outcome = 'scored') AS n_scored,
       count(*) FILTER (outcome = 'no_score') AS n_no_score,
       count(*) FILTER (outcome = 'no_document') AS n_no_document,
       count(DISTINCT tpt_id_key) FILTER (outcome <> 'no_document') AS n_stored,
       n_keys - n_stored AS n_no_result,
       (SELECT reason FROM outcome_ledger l WHERE l.run_id = r.run_id AND reason IS NOT NULL
        GROUP BY reason ORDER BY count(*) DESC, reason LIMIT 1) AS top_reason
FROM poll_runs r LEFT JOIN outcome_ledger USING (run_id)
GROUP BY r.run_id, attempt, state
