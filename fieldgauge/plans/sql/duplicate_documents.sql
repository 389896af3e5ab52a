SELECT tpt_id_key, collection AS root, n_documents,
       coalesce(string_agg(member, '|' ORDER BY member) FILTER (n_values > 1), '') AS differing_members
FROM (
    SELECT tpt_id_key, collection, m.key AS member, count(*) AS n_documents, count(DISTINCT m.value) AS n_values
    FROM (
        SELECT tptIdKey AS tpt_id_key, root AS collection, to_json(p) AS document FROM plan_documents p
        UNION ALL
        SELECT tptIdKey, 'fieldtrials', to_json(t) FROM trial_documents t
    ), json_each(document) m
    GROUP BY ALL
)
WHERE n_documents > 1
GROUP BY ALL
