SELECT field_testing_id, tpt_id_key, td_key,
       CASE WHEN field_testing_id IS NULL OR td_key IS NULL THEN 'incomplete'
            WHEN field_testing_id NOT IN (SELECT field_testing_id FROM field_testing) THEN 'child_unknown'
            WHEN td_key = tpt_id_key THEN 'self_link'
            WHEN NOT EXISTS (FROM field_testing p WHERE p.tpt_id_key = td_key) THEN 'parent_unknown'
            WHEN NOT EXISTS (FROM field_testing p WHERE p.tpt_id_key = td_key AND p.field_testing_type = '1')
                THEN 'parent_not_td' END AS defect,
       n_rows
FROM (SELECT *, count(*) AS n_rows FROM td_reference GROUP BY ALL) LEFT JOIN field_testing USING (field_testing_id)
WHERE defect IS NOT NULL
