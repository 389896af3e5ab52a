-- uses: outcome_ledger, key_spans
WITH per_key AS (
    SELECT run_id, tpt_id_key, bool_and(outcome = 'no_document') AS is_lost,
           coalesce(sum(strlen(body)) FILTER (outcome = 'scored'), 0) AS n_bytes
    FROM outcome_ledger LEFT JOIN (SELECT * FROM calls WHERE service = 'score') USING (run_id, tpt_id_key, rule_name)
    GROUP BY ALL
), lines AS (
    SELECT run_id, outcome AS list_name, tpt_id_key, rule_name AS detail FROM outcome_ledger WHERE outcome <> 'scored'
    UNION ALL
    SELECT run_id, 'no_result', tpt_id_key, NULL FROM per_key WHERE is_lost
    UNION ALL
    SELECT run_id, 'write_flags', tpt_id_key, (n_bytes > 409600)::INTEGER::VARCHAR FROM per_key WHERE NOT is_lost
    UNION ALL
    SELECT run_id, 'timings', tpt_id_key, printf('%.6f', (last_micros - first_micros) / 1e6)
    FROM per_key JOIN key_spans USING (run_id, tpt_id_key)
)
SELECT run_id, strftime(started_at AT TIME ZONE 'UTC', 'run_%m%d%Y_%H%M%S') AS folder, list_name,
       row_number() OVER (PARTITION BY run_id, list_name ORDER BY tpt_id_key, detail) AS line_no,
       concat_ws(',', tpt_id_key, detail) AS line
FROM lines JOIN poll_runs USING (run_id)
