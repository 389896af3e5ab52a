SELECT run_id, tpt_id_key,
       epoch_us(min(started_at)) AS first_micros, epoch_us(max(greatest(started_at, ended_at))) AS last_micros
FROM service_calls
GROUP BY ALL
