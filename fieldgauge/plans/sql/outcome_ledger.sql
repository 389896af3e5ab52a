-- uses: fetches, scorer_reply_parse
SELECT run_id, tpt_id_key, rule_name,
       CASE WHEN verdict <> 'usable' THEN 'no_document' WHEN ok THEN 'scored' ELSE 'no_score' END AS outcome,
       CASE WHEN verdict <> 'usable' THEN verdict
            WHEN ok IS NULL THEN 'no_call' WHEN NOT ok THEN 'bad_reply' END AS reason,
       CASE WHEN verdict = 'usable' THEN score END AS score
FROM fetches LEFT JOIN scorer_reply_parse USING (run_id, tpt_id_key, rule_name)
