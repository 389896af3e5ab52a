-- uses: slots
-- The slots that count, as the rules stand, without exceptions, and under the proposed weights.
SELECT v.variant, s.*, w.weight, w.section
FROM slots s
JOIN rule_registry r USING (rule_name)
JOIN field_weights w
  ON w.status = r.status AND w.field = s.field AND w.region = 'TBD'
 AND w.indication = s.tpt_id_key[1] AND w.trial = s.tpt_id_key[2],
     unnest(['present', 'strict', 'proposed']) v(variant)
WHERE w.weight > 0
  AND w.version = CASE v.variant WHEN 'proposed' THEN 'td_v2' ELSE r.version END
  AND (v.variant = 'strict'
       OR NOT CASE w.exception WHEN 'CROPSAFETY' THEN crop_safety WHEN 'PHSES' THEN ph_assessment ELSE false END)
