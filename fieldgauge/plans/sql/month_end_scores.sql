-- uses: scored_entries
WITH dated AS (
    SELECT *, date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS recorded_in FROM scored_entries
), standing AS (
    SELECT first_day, dated.*
    FROM (SELECT unnest(generate_series(min(recorded_in), max(recorded_in), INTERVAL 1 MONTH)) AS first_day FROM dated)
    JOIN dated ON recorded_in <= first_day
    QUALIFY row_number() OVER (PARTITION BY first_day, tpt_id_key, rule_name ORDER BY recorded_at DESC) = 1
)
SELECT strftime(first_day, '%Y-%m') AS month, rule_name, count(*) AS n_keys,
       count(*) FILTER (recorded_in = first_day) AS n_updated, count(*) FILTER (score >= 100) AS n_complete,
       avg(score) AS mean_score
FROM standing
GROUP BY ALL
