-- uses: present_documents AS subjects, slots
SELECT tpt_id_key, rule_name, path, count(*) AS n_slots, count(*) FILTER (filled) AS n_filled
FROM slots
GROUP BY ALL
