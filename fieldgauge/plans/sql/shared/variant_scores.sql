-- uses: variant_credits
SELECT variant, run_id, tpt_id_key, rule_name,
       coalesce(sum(weight * credit), 0)::BIGINT AS earned,
       coalesce(sum(weight), 0)::BIGINT AS possible,
       100 * earned / nullif(possible, 0) AS score,
       coalesce(list(field ORDER BY field) FILTER (credit = 0), []) AS missing,
       coalesce(list(field ORDER BY field) FILTER (field IS NOT NULL), []) AS counted,
       array_to_string(missing, '|') AS missing_fields
FROM (SELECT DISTINCT unnest(['present', 'strict', 'proposed']) AS variant, run_id, tpt_id_key, rule_name FROM subjects)
LEFT JOIN variant_credits USING (variant, run_id, tpt_id_key, rule_name)
GROUP BY variant, run_id, tpt_id_key, rule_name
