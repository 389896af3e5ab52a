-- uses: calls
SELECT c.*, r.root, r.selection, json_extract(json, '$.data.' || r.root) AS documents,
       CASE WHEN http_status IS NULL OR body IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(json) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(json, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
            WHEN json_type(documents) IS DISTINCT FROM 'ARRAY' THEN 'no_root'
            WHEN json_array_length(documents) = 0 THEN 'empty'
            ELSE 'usable' END AS verdict
FROM calls c LEFT JOIN rule_registry r USING (rule_name)
WHERE service = 'fetch'
