-- uses: outcome_ledger
-- The alert feed without the wording of its messages.
SELECT run_id, kind, coalesce(tpt_id_key, '') AS tpt_id_key, coalesce(rule_name, '') AS rule_name,
       CASE WHEN kind IN ('no_score', 'no_document') THEN 'warning' WHEN kind = 'no_result' THEN 'error'
            ELSE 'info' END AS severity,
       n_keys
FROM (
    SELECT run_id, 'rule_done' AS kind, tpt_id_key, rule_name FROM outcome_ledger
    UNION ALL BY NAME
    SELECT run_id, outcome AS kind, tpt_id_key, rule_name FROM outcome_ledger WHERE outcome <> 'scored'
    UNION ALL BY NAME
    SELECT run_id, tpt_id_key, CASE WHEN bool_and(outcome = 'no_document') THEN 'no_result' ELSE 'stored' END AS kind
    FROM outcome_ledger GROUP BY ALL
    UNION ALL BY NAME
    SELECT run_id, 'run_end' AS kind, count(DISTINCT tpt_id_key) AS n_keys FROM outcome_ledger GROUP BY ALL
)
