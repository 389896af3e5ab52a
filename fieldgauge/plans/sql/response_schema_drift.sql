-- uses: fetches
WITH RECURSIVE expected AS (
    SELECT DISTINCT rule_name, array_to_string(names[:unnest(generate_series(1, len(names)))], '.') AS path
    FROM (SELECT rule_name, string_split(unnest(selection), '.') AS names FROM rule_registry)
), members AS (
    SELECT run_id, tpt_id_key, rule_name, started_at, root AS path, documents AS value
    FROM fetches
    WHERE verdict = 'usable'
    UNION ALL
    SELECT run_id, tpt_id_key, rule_name, started_at, concat(path, '.' || unnest(json_keys(value))),
           unnest(json_extract(value, '$.*') || json_extract(value, '$[*]'))
    FROM members SEMI JOIN expected USING (rule_name, path)
)
SELECT rule_name, path, count(DISTINCT (run_id, tpt_id_key)) AS n_calls, count(DISTINCT tpt_id_key) AS n_keys,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM members ANTI JOIN expected USING (rule_name, path)
GROUP BY ALL
