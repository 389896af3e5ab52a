-- uses: catalog_entries, rule_outcomes
-- What a run would report for any key that the tables mention.
SELECT k.tpt_id_key, coalesce(r.rule_name, 'none') AS rule_name, c.doc_type, c.trial_year,
       CASE WHEN r.rule_name IS NULL THEN 'unrouted' ELSE coalesce(o.outcome, 'no_document') END AS outcome,
       o.earned, o.possible, o.score, o.missing_fields
FROM (SELECT tpt_id_key FROM change_log UNION SELECT tpt_id_key FROM backfill_keys
      UNION SELECT tpt_id_key FROM field_testing) k
LEFT JOIN catalog_entries c USING (tpt_id_key)
LEFT JOIN rule_registry r ON r.doc_type = c.doc_type AND r.key_length = length(k.tpt_id_key)
LEFT JOIN rule_outcomes o ON o.tpt_id_key = k.tpt_id_key AND o.rule_name = r.rule_name
