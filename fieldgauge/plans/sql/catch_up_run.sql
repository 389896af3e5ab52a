-- uses: key_outcomes, poll_window_replay
SELECT *
FROM key_outcomes
JOIN (
    SELECT tpt_id_key, count(*) AS n_lost, min(create_date) AS first_lost
    FROM poll_window_replay
    WHERE fate IN ('late', 'uncovered')
    GROUP BY ALL
) USING (tpt_id_key)
