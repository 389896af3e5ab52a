-- uses: scores
SELECT tpt_id_key, rule_name, p.earned, p.possible, p.score,
       s.earned AS strict_earned, s.possible AS strict_possible, s.score AS strict_score,
       array_to_string([f FOR f IN s.counted IF f NOT IN p.counted], '|') AS waived_fields,
       array_to_string([f FOR f IN s.missing IF f IN p.counted AND f NOT IN p.missing], '|') AS rescued_fields
FROM scores p JOIN variant_scores s USING (tpt_id_key, rule_name)
WHERE s.variant = 'strict' AND (p.earned <> s.earned OR p.possible <> s.possible)
