-- uses: scored_entries
SELECT e.tpt_id_key, e.rule_name, e.recorded_at, p.recorded_at AS previous_at, e.score, e.score - p.score AS delta,
       array_to_string([f FOR f IN p.gaps IF f NOT IN e.gaps], '|') AS fixed_fields,
       array_to_string([f FOR f IN e.gaps IF f NOT IN p.gaps], '|') AS new_gaps
FROM scored_entries e
JOIN scored_entries p ON p.tpt_id_key = e.tpt_id_key AND p.rule_name = e.rule_name AND p.entry_no = e.entry_no - 1
WHERE e.score <> p.score OR e.gaps <> p.gaps
