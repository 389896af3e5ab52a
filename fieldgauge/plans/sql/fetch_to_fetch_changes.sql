-- uses: fetched_documents AS subjects, slots
WITH complete AS (
    SELECT run_id, tpt_id_key, rule_name, coalesce(list(path ORDER BY path) FILTER (is_complete), []) AS paths
    FROM (SELECT run_id, tpt_id_key, rule_name, path, bool_and(filled) AS is_complete FROM slots GROUP BY ALL)
    GROUP BY ALL
), steps AS (
    SELECT run_id, tpt_id_key, rule_name, lag(run_id) OVER w AS previous_run_id, body = lag(body) OVER w AS same_body,
           paths, lag(paths) OVER w AS earlier
    FROM fetches JOIN complete USING (run_id, tpt_id_key, rule_name)
    WINDOW w AS (PARTITION BY tpt_id_key, rule_name ORDER BY started_at, run_id)
)
SELECT * EXCLUDE (paths, earlier),
       array_to_string([p FOR p IN paths IF p NOT IN earlier], '|') AS completed_paths,
       array_to_string([p FOR p IN earlier IF p NOT IN paths], '|') AS broken_paths
FROM steps
WHERE previous_run_id IS NOT NULL
