SELECT tpt_id_key, create_date, min(arrived_at) AS arrived_at, count(*) AS n_rows
FROM change_log
WHERE tpt_id_key IS NOT NULL AND create_date IS NOT NULL
GROUP BY ALL
