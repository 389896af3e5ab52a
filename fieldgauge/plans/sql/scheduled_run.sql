-- uses: key_outcomes
SELECT * FROM key_outcomes
WHERE tpt_id_key IN (
    SELECT tpt_id_key FROM change_log WHERE create_date BETWEEN '2024-01-30 02:00:00+00' AND '2024-01-30 08:30:00+00')
