-- uses: rule_outcomes
WITH routes AS (
    SELECT DISTINCT tpt_id_key, rule_name, r.doc_type
    FROM backfill_keys k
    JOIN rule_registry r
      ON r.key_length = length(tpt_id_key)
     AND r.doc_type = CASE k.doc_type WHEN 'Trial Description' THEN 'TD' ELSE k.doc_type END
)
SELECT tpt_id_key, coalesce(routes.rule_name, 'none') AS rule_name, doc_type, 2021 AS trial_year,
       CASE WHEN routes.rule_name IS NULL THEN 'unrouted' ELSE coalesce(outcome, 'no_document') END AS outcome,
       earned, possible, score, missing_fields
FROM (SELECT DISTINCT tpt_id_key FROM backfill_keys WHERE tpt_id_key <> '')
LEFT JOIN routes USING (tpt_id_key)
LEFT JOIN rule_outcomes USING (tpt_id_key, rule_name)
