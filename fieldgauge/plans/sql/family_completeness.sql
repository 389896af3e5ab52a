-- uses: key_links, scores
WITH RECURSIVE neighbours AS (
    SELECT child AS a, parent AS b FROM key_links UNION SELECT parent, child FROM key_links
), reached AS (
    SELECT tpt_id_key, tpt_id_key AS origin
    FROM (SELECT tpt_id_key FROM field_testing WHERE tpt_id_key IS NOT NULL UNION SELECT parent FROM key_links)
    UNION
    SELECT b, origin FROM reached JOIN neighbours ON a = tpt_id_key WHERE origin < b
)
SELECT family_key, count(DISTINCT tpt_id_key) AS n_keys,
       count(DISTINCT tpt_id_key) FILTER (s.score IS NOT NULL) AS n_scored_keys,
       coalesce(sum(s.earned), 0)::BIGINT AS earned, coalesce(sum(s.possible), 0)::BIGINT AS possible,
       100 * sum(s.earned) / nullif(sum(s.possible), 0) AS score
FROM (SELECT tpt_id_key, min(origin) AS family_key FROM reached GROUP BY ALL) LEFT JOIN scores s USING (tpt_id_key)
GROUP BY family_key
