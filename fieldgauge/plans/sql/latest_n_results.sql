-- uses: records
SELECT tpt_id_key,
       (row_number() OVER (PARTITION BY tpt_id_key ORDER BY trial_year DESC NULLS LAST, recorded_at DESC))::INTEGER
           AS place,
       trial_year, "timestamp", doc_type, rule_names, lowest_score, compressed_input IS NOT NULL AS compressed
FROM records
QUALIFY place <= 3
