-- uses: weighted_slots
SELECT variant, run_id, tpt_id_key, rule_name, field, section, weight,
       count(*) AS n_slots, count(*) FILTER (filled) AS n_filled, bool_and(filled)::INTEGER AS credit
FROM weighted_slots
GROUP BY ALL
