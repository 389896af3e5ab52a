-- uses: field_credits
SELECT tpt_id_key, rule_name, sum(weight)::BIGINT AS possible,
       count(*) FILTER (n_filled BETWEEN 1 AND n_slots - 1) AS n_partial,
       100 * sum(weight * credit) / possible AS score_all,
       100 * sum(weight * n_filled / n_slots) / possible AS score_fraction,
       100 * sum(weight * sign(n_filled)) / possible AS score_any
FROM field_credits
GROUP BY tpt_id_key, rule_name
