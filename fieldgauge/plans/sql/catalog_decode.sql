-- uses: catalog_rows
SELECT field_testing_id, tpt_id_key, doc_type, status, trial_year,
       tpt_id_key[1:1] AS indication, tpt_id_key[2:2] AS trial_type, tpt_id_key[5:7] AS country,
       tpt_id_key[10:21] AS suffix,
       CASE WHEN regexp_full_match(tpt_id_key[3:4], '[0-9]{2}') THEN 2000 + tpt_id_key[3:4]::INTEGER END AS key_year,
       EXISTS (FROM rule_registry r WHERE r.doc_type = c.doc_type AND r.key_length = length(tpt_id_key)) AS routable
FROM catalog_rows c
