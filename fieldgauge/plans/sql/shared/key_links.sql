SELECT DISTINCT tpt_id_key AS child, td_key AS parent
FROM field_testing JOIN td_reference USING (field_testing_id)
WHERE tpt_id_key IS NOT NULL AND td_key IS NOT NULL
