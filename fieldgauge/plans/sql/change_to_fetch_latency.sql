-- uses: changes
WITH starts AS (
    SELECT tpt_id_key, started_at, min(run_id) AS run_id FROM service_calls WHERE service = 'fetch' GROUP BY ALL
)
SELECT c.tpt_id_key, create_date, run_id, started_at AS fetched_at,
       epoch_us(started_at) - epoch_us(create_date) AS wait_micros
FROM changes c ASOF LEFT JOIN starts s ON s.tpt_id_key = c.tpt_id_key AND c.create_date <= s.started_at
WHERE c.tpt_id_key IN (SELECT tpt_id_key FROM starts)
