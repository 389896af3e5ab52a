-- uses: path_steps
SELECT run_id, tpt_id_key, rule_name, path, field, location, crop_safety, ph_assessment,
       CASE WHEN len(rest) = 0 THEN 'value' ELSE 'container' END AS kind,
       CASE WHEN len(rest) > 0 OR type = 'NULL' THEN false
            WHEN type = 'VARCHAR' THEN regexp_matches(value ->> '$', '[^ \x09-\x0D]')
            WHEN type = 'ARRAY'
                THEN len(list_filter(value ->> '$[*]', lambda t: regexp_matches(t, '[^ \x09-\x0D]'))) > 0
            WHEN type = 'BOOLEAN' AND ends_with(path, '.hasName') THEN value::BOOLEAN
            ELSE value::VARCHAR <> 'NaN' END AS filled
FROM path_steps
WHERE is_selected AND (len(rest) = 0 OR type <> 'OBJECT')
