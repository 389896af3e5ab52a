-- uses: records
SELECT tpt_id_key, e.rule_name, recorded_at, e.score, list_sort(list_distinct(coalesce(e.missing_fields, []))) AS gaps,
       row_number() OVER (PARTITION BY tpt_id_key, e.rule_name ORDER BY recorded_at) AS entry_no
FROM records, unnest(rule_results) t(e)
WHERE e.score IS NOT NULL
