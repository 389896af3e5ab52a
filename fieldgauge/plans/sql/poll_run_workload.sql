-- uses: poll_window_replay
SELECT run_id, window_start, window_end,
       count(*) FILTER (arrived_at <= started_at) AS n_changes,
       count(DISTINCT tpt_id_key) FILTER (arrived_at <= started_at) AS n_keys,
       count(*) FILTER (first_run_id = run_id) AS n_new_changes,
       n_keys - count(DISTINCT tpt_id_key) FILTER (first_run_id = run_id) AS n_repeat_keys,
       count(*) FILTER (arrived_at > started_at) AS n_not_arrived
FROM poll_windows
LEFT JOIN (changes JOIN poll_window_replay USING (tpt_id_key, create_date))
  ON create_date BETWEEN window_start AND window_end
GROUP BY run_id, window_start, window_end
