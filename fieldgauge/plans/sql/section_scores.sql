-- uses: field_credits
SELECT *, 100 * earned / possible AS score,
       earned < possible
           AND row_number() OVER (PARTITION BY tpt_id_key, rule_name ORDER BY earned - possible, section) = 1 AS weakest
FROM (
    SELECT tpt_id_key, rule_name, section, count(*) AS n_fields,
           sum(weight * credit)::BIGINT AS earned, sum(weight)::BIGINT AS possible
    FROM field_credits
    GROUP BY ALL
)
