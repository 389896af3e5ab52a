-- uses: scores
WITH sites AS (
    SELECT DISTINCT tptIdKey AS tpt_id_key, root,
           translate(regexp_replace(r.siteName, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name
    FROM plan_documents, unnest(trialResponsibles) t(r)
    WHERE name <> ''
), members AS (
    SELECT coalesce(name, '(none)') AS site, scores.*
    FROM scores JOIN rule_registry USING (rule_name) LEFT JOIN sites USING (tpt_id_key, root)
    WHERE root <> 'fieldtrials' AND score IS NOT NULL
), top_gaps AS (
    SELECT site, rule_name, field, count(*) AS n
    FROM members, unnest(missing) t(field)
    GROUP BY site, rule_name, field
    QUALIFY row_number() OVER (PARTITION BY site, rule_name ORDER BY n DESC, field) = 1
)
SELECT site, rule_name, count(*) AS n_keys, count(*) FILTER (score = 100) AS n_complete, avg(score) AS mean_score,
       field AS top_gap, coalesce(n, 0) AS top_gap_keys
FROM members LEFT JOIN top_gaps USING (site, rule_name)
GROUP BY ALL
