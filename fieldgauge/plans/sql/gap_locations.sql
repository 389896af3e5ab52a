-- uses: present_documents AS subjects, weighted_slots
SELECT DISTINCT tpt_id_key, rule_name, field, location, kind
FROM weighted_slots
WHERE variant = 'present' AND NOT filled
