-- uses: key_links
WITH RECURSIVE walks AS (
    SELECT [child, parent] AS keys FROM key_links WHERE child <> parent
    UNION ALL
    SELECT list_append(keys, parent) FROM walks JOIN key_links ON child = keys[-1] WHERE parent NOT IN keys
)
SELECT keys[1] AS tpt_id_key, keys[-1] AS ancestor, min(len(keys) - 1)::INTEGER AS hops,
       bool_and(keys[-1] NOT IN (SELECT child FROM key_links WHERE child <> parent)) AS is_origin
FROM walks
GROUP BY ALL
