-- uses: calls, key_spans
SELECT *
FROM (
    SELECT run_id, count(*) AS n_keys, sum(last_micros - first_micros)::BIGINT AS key_micros,
           max(last_micros - first_micros) AS max_key_micros,
           first(tpt_id_key ORDER BY last_micros - first_micros DESC, tpt_id_key) AS slowest_key,
           max(last_micros) - min(first_micros) AS wall_micros
    FROM key_spans
    GROUP BY ALL
) JOIN (
    SELECT run_id,
           coalesce(sum(micros) FILTER (service = 'fetch'), 0)::BIGINT AS fetch_micros,
           coalesce(sum(micros) FILTER (service = 'score'), 0)::BIGINT AS score_micros,
           count(*) FILTER (ended_at IS NULL) AS n_unanswered
    FROM (SELECT *, greatest(epoch_us(ended_at) - epoch_us(started_at), 0) AS micros FROM calls)
    GROUP BY ALL
) USING (run_id)
