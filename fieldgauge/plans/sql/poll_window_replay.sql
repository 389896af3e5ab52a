-- uses: changes, poll_windows
SELECT tpt_id_key, create_date, count(*) FILTER (arrived_at <= started_at) AS n_runs,
       first(run_id ORDER BY started_at, run_id) FILTER (arrived_at <= started_at) AS first_run_id,
       CASE WHEN n_runs > 1 THEN 'repeated' WHEN n_runs = 1 THEN 'once'
            WHEN NOT EXISTS (FROM poll_windows w WHERE w.window_end >= create_date) THEN 'pending'
            WHEN count(run_id) > 0 THEN 'late' ELSE 'uncovered' END AS fate
FROM changes LEFT JOIN poll_windows ON create_date BETWEEN window_start AND window_end
GROUP BY tpt_id_key, create_date
