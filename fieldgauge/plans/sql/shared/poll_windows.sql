SELECT run_id, started_at,
       date_trunc('second', started_at) - INTERVAL 1080 MINUTE AS window_start,
       date_trunc('second', started_at) - INTERVAL 690 MINUTE AS window_end
FROM poll_runs
WHERE state = 'success'
