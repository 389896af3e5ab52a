-- uses: outcome_ledger, key_spans, catalog_entries
SELECT run_id, tpt_id_key, trial_year,
       strftime(make_timestamp(last_micros + 500), '%Y-%m-%dT%H:%M:%S.%gZ') AS "timestamp", doc_type,
       count(*)::INTEGER AS n_entries, (count(*) FILTER (outcome = 'no_score'))::INTEGER AS n_empty,
       string_agg(concat(rule_name, '=', score), '|' ORDER BY rule_name) AS results
FROM outcome_ledger JOIN key_spans USING (run_id, tpt_id_key) LEFT JOIN catalog_entries USING (tpt_id_key)
WHERE outcome <> 'no_document'
GROUP BY ALL
