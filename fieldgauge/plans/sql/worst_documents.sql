-- uses: scores
SELECT rule_name, tpt_id_key[5:7] AS country,
       (row_number() OVER (PARTITION BY rule_name, country ORDER BY score, tpt_id_key))::INTEGER AS place,
       tpt_id_key, score, missing_fields, avg(score) OVER (PARTITION BY rule_name, country) AS country_mean
FROM scores
WHERE score IS NOT NULL
QUALIFY place <= 10 AND score < 100
