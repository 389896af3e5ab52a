SELECT r.rule_name, r.root, m.key AS path, m.value ->> '$' AS field,
       list_contains(r.selection, m.key) AS is_selected,
       len(list_filter(r.selection, lambda s: starts_with(s, m.key || '.'))) > 0 AS is_container
FROM rule_registry r, json_each(r.attribute_mapping) m
