-- uses: outcome_ledger
WITH attempts AS (
    SELECT l.*, started_at,
           count(*) FILTER (outcome = 'scored')
               OVER (PARTITION BY tpt_id_key, rule_name ORDER BY started_at DESC, run_id DESC) AS successes_ahead
    FROM outcome_ledger l JOIN fetches USING (run_id, tpt_id_key, rule_name)
)
SELECT tpt_id_key, rule_name,
       first(f.run_id ORDER BY f.started_at, f.run_id) AS first_run_id,
       last(f.run_id ORDER BY f.started_at, f.run_id) AS last_run_id,
       min(f.started_at) AS first_at, max(f.started_at) AS last_at, count(*) AS n_failures,
       string_agg(DISTINCT f.reason, '|' ORDER BY f.reason) AS reasons, min(s.run_id) AS recovered_run_id
FROM (SELECT * FROM attempts WHERE outcome <> 'scored') f
LEFT JOIN (SELECT * FROM attempts WHERE outcome = 'scored') s USING (tpt_id_key, rule_name, successes_ahead)
GROUP BY tpt_id_key, rule_name, successes_ahead
HAVING count(*) >= 2
