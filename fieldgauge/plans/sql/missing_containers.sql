-- uses: present_documents AS subjects, path_steps
SELECT tpt_id_key, rule_name, path, field,
       count(*) FILTER (type = 'NULL') AS n_null, count(*) FILTER (value::VARCHAR = '[]') AS n_empty
FROM path_steps
WHERE is_container AND len(rest) = 0
GROUP BY ALL
HAVING n_null + n_empty > 0
