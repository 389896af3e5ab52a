-- uses: cohort_parents
SELECT DISTINCT type_text AS doc_type, td_key AS parent_td, tpt_id_key, status
FROM catalog_rows JOIN td_reference USING (field_testing_id)
WHERE field_testing_type = '3' AND td_key IN (SELECT tpt_id_key FROM cohort_parents)
