SELECT *, make_timestamptz(
              epoch_us("timestamp"[:19]::TIMESTAMP) + 1000 * regexp_extract("timestamp", '\.(\d+)Z', 1)::BIGINT
          ) AS recorded_at,
       array_to_string(list_sort([e.rule_name FOR e IN rule_results]), '|') AS rule_names,
       list_min([e.score FOR e IN rule_results]) AS lowest_score
FROM (SELECT DISTINCT * FROM stored_results)
