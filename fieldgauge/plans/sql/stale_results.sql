-- uses: changes, records
SELECT tpt_id_key, CASE WHEN last_stored IS NULL THEN 'never_stored' ELSE 'stale' END AS state, last_stored,
       count(*) AS n_unserved, min(create_date) AS first_unserved, max(create_date) AS last_change
FROM changes LEFT JOIN (SELECT tpt_id_key, max(recorded_at) AS last_stored FROM records GROUP BY ALL) USING (tpt_id_key)
WHERE last_stored IS NULL OR last_stored < create_date
GROUP BY ALL
