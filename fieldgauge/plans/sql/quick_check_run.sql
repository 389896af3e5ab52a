-- uses: key_outcomes, changes
SELECT * FROM key_outcomes
WHERE tpt_id_key IN (SELECT tpt_id_key FROM changes ORDER BY create_date DESC, tpt_id_key LIMIT 10)
