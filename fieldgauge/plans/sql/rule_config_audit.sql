-- uses: mapped_paths
WITH weights AS (SELECT rule_name, field, exception FROM rule_registry JOIN field_weights USING (version, status))
SELECT rule_name, 'path_not_selected' AS finding, path AS subject
FROM mapped_paths WHERE NOT is_selected AND NOT is_container
UNION
SELECT rule_name, 'path_not_mapped', path
FROM (SELECT rule_name, root, unnest(selection) AS path FROM rule_registry) s
ANTI JOIN mapped_paths USING (rule_name, path)
WHERE path <> s.root || '.tptIdKey'
UNION
SELECT rule_name, 'field_not_weighted', field FROM mapped_paths ANTI JOIN weights USING (rule_name, field)
UNION
SELECT rule_name, 'field_not_scorable', field
FROM weights ANTI JOIN (SELECT * FROM mapped_paths WHERE is_selected) USING (rule_name, field)
UNION
SELECT rule_name, 'exception_unbound', exception FROM weights WHERE exception NOT IN ('CROPSAFETY', 'PHSES')
