-- uses: scores
WITH gaps AS (
    SELECT rule_name, tpt_id_key, unnest(missing) AS field FROM scores
), holdings AS (
    SELECT rule_name, [a.field, b.field] AS members
    FROM gaps a JOIN gaps b USING (rule_name, tpt_id_key) WHERE a.field < b.field
    UNION ALL
    SELECT rule_name, [a.field, b.field, c.field]
    FROM gaps a JOIN gaps b USING (rule_name, tpt_id_key) JOIN gaps c USING (rule_name, tpt_id_key)
    WHERE a.field < b.field AND b.field < c.field
)
SELECT rule_name, array_to_string(members, '|') AS fields, len(members)::INTEGER AS set_size, n_keys,
       n_keys / n_scored AS support, n_keys / n_scored / product(n_alone / n_scored) AS lift
FROM (SELECT *, unnest(members) AS field FROM (SELECT *, count(*) AS n_keys FROM holdings GROUP BY ALL))
JOIN (SELECT rule_name, field, count(*) AS n_alone FROM gaps GROUP BY ALL) USING (rule_name, field)
JOIN (SELECT rule_name, count(score) AS n_scored FROM scores GROUP BY ALL) USING (rule_name)
WHERE n_keys >= 5 AND n_keys >= 0.02 * n_scored
GROUP BY rule_name, members, n_keys, n_scored
