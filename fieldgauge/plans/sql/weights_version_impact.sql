-- uses: scores
SELECT tpt_id_key, rule_name, o.possible AS old_possible, n.possible AS new_possible,
       o.score AS old_score, n.score AS new_score,
       CASE WHEN o.score IS NULL OR n.score IS NULL THEN 'unscored'
            ELSE ['down', 'same', 'up'][2 + sign(n.earned * o.possible - o.earned * n.possible)] END AS effect,
       array_to_string([f FOR f IN o.missing IF f NOT IN n.missing], '|') AS no_longer_missing,
       array_to_string([f FOR f IN n.missing IF f NOT IN o.missing], '|') AS newly_missing
FROM scores o JOIN variant_scores n USING (tpt_id_key, rule_name) JOIN rule_registry r USING (rule_name)
WHERE n.variant = 'proposed' AND r.root = 'trialDescriptions'
