-- uses: records
WITH sized AS (
    SELECT *, coalesce(list_sum([strlen(e.input) FOR e IN rule_results]), 0)::BIGINT AS bytes_before FROM records
), moved AS (
    SELECT tpt_id_key, "timestamp", e.rule_name AS moved_rule, e.input
    FROM sized, unnest(rule_results) t(e)
    WHERE bytes_before > 409600 AND compressed_input IS NULL AND e.input IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tpt_id_key, "timestamp"
        ORDER BY list_position(['TrialCompleteness', 'TDCompleteness_0', 'TDCompleteness_1'], e.rule_name) NULLS LAST,
                 e.rule_name) = 1
)
SELECT tpt_id_key, "timestamp", (moved_rule IS NOT NULL)::INTEGER AS flag, moved_rule, sha256(input) AS moved_sha256,
       bytes_before, bytes_before + coalesce(2 - strlen(input), 0) AS bytes_after,
       bytes_after > 409600 AS still_oversize
FROM sized LEFT JOIN moved USING (tpt_id_key, "timestamp")
