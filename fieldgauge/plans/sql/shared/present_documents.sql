SELECT 0 AS run_id, d.tptIdKey AS tpt_id_key, r.rule_name, d.document
FROM (
    SELECT tptIdKey, root, to_json(p) AS document FROM plan_documents p
    UNION ALL
    SELECT tptIdKey, 'fieldtrials', to_json(t) FROM trial_documents t
) d
JOIN rule_registry r USING (root)
