-- uses: fetched_documents AS subjects, variant_scores, scorer_reply_parse
SELECT run_id, tpt_id_key, rule_name, earned, possible, s.score, s.missing_fields, r.score AS outside_score
FROM variant_scores s LEFT JOIN scorer_reply_parse r USING (run_id, tpt_id_key, rule_name)
WHERE variant = 'present'
