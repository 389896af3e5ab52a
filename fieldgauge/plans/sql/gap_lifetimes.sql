-- uses: scored_entries
WITH islands AS (
    SELECT tpt_id_key, rule_name, field, min(recorded_at) AS opened_at, max(entry_no) + 1 AS entry_no
    FROM (
        SELECT *, entry_no - row_number() OVER (PARTITION BY tpt_id_key, rule_name, field ORDER BY entry_no) AS island
        FROM scored_entries, unnest(gaps) t(field)
    )
    GROUP BY tpt_id_key, rule_name, field, island
)
SELECT rule_name, field, count(*) AS n_gaps, count(*) - count(days) AS n_open,
       count(*) - count(DISTINCT tpt_id_key) AS n_reopened, median(days) AS median_days, max(days) AS max_days
FROM (
    SELECT *, (epoch_us(recorded_at) - epoch_us(opened_at)) / 86400e6 AS days
    FROM islands LEFT JOIN scored_entries USING (tpt_id_key, rule_name, entry_no)
)
GROUP BY ALL
