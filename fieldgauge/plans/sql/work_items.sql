-- uses: changes, catalog_entries
SELECT tpt_id_key, n_changes, last_change, coalesce(n_catalog_rows, 0) AS n_catalog_rows, doc_type, trial_year,
       (SELECT coalesce(string_agg(rule_name, '|' ORDER BY rule_name), '') FROM rule_registry r
        WHERE r.doc_type = c.doc_type AND r.key_length = length(k.tpt_id_key)) AS rule_names
FROM (SELECT tpt_id_key, count(*) AS n_changes, max(create_date) AS last_change FROM changes GROUP BY ALL) k
LEFT JOIN catalog_entries c USING (tpt_id_key)
