SELECT f.*, t.decode1 AS type_text,
       CASE t.decode1 WHEN 'Trial Description' THEN 'TD' ELSE t.decode1 END AS doc_type,
       s.code_value AS status_code, concat(s.code_value, ': ', s.decode1) AS status,
       CASE WHEN regexp_full_match(trim(field_year, ' '), '[0-9]{4}') THEN field_year::INTEGER END AS trial_year
FROM field_testing f
LEFT JOIN master_code t ON t.code_id = f.field_testing_type_code_id
LEFT JOIN master_code s ON s.code_id = f.status_code_id
