-- uses: work_items
SELECT w.tpt_id_key, n_changes, last_change, doc_type,
       CASE WHEN n_catalog_rows = 0 THEN CASE WHEN known_as IS NULL THEN 'not_in_catalog' ELSE 'misspelt' END
            WHEN doc_type IN (SELECT doc_type FROM rule_registry) THEN 'wrong_length'
            WHEN doc_type IS NOT NULL THEN 'type_without_rule'
            ELSE 'unknown_type' END AS reason,
       known_as
FROM work_items w
LEFT JOIN (SELECT DISTINCT tpt_id_key AS known_as FROM field_testing)
  ON n_catalog_rows = 0
 AND known_as = translate(regexp_replace(w.tpt_id_key, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                          'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE rule_names = ''
