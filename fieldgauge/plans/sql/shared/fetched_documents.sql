-- uses: fetches
SELECT run_id, tpt_id_key, rule_name, unnest(json_extract(documents, '$[*]')) AS document
FROM fetches
WHERE verdict = 'usable'
