-- uses: scores, catalog_rows
SELECT tpt_id_key, status_code, s0.score AS score_0, s1.score AS score_1,
       CASE WHEN s0.score IS NULL OR s1.score IS NULL THEN 'unscored' WHEN s0.score < 100 THEN 'none'
            WHEN s1.score < 100 THEN 'status_0' ELSE 'status_1' END AS readiness,
       CASE readiness WHEN 'none' THEN s0.missing_fields WHEN 'status_0' THEN s1.missing_fields
            WHEN 'status_1' THEN '' END AS blocking_fields
FROM scores s0
JOIN scores s1 USING (tpt_id_key)
LEFT JOIN (
    SELECT tpt_id_key, last(status_code ORDER BY field_testing_id) AS status_code FROM catalog_rows GROUP BY ALL
) USING (tpt_id_key)
WHERE s0.rule_name = 'TDCompleteness_0' AND s1.rule_name = 'TDCompleteness_1'
