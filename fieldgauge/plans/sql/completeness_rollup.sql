-- uses: scores
SELECT rule_name, coalesce(i, '(all)') AS indication, coalesce(y, '(all)') AS key_year, coalesce(c, '(all)') AS country,
       count(*) AS n_keys, count(score) AS n_scored, count(*) FILTER (score = 100) AS n_complete,
       avg(score) AS mean_score, 100 * sum(earned) / nullif(sum(possible), 0) AS pooled_score
FROM (SELECT *, tpt_id_key[1:1] AS i, tpt_id_key[3:4] AS y, tpt_id_key[5:7] AS c FROM scores)
GROUP BY rule_name, CUBE (i, y, c)
