-- uses: fetches
SELECT run_id, tpt_id_key, rule_name, verdict,
       CASE verdict WHEN 'usable' THEN json_array_length(documents) ELSE 0 END::INTEGER AS n_documents,
       strlen(body) AS body_bytes
FROM fetches
