-- uses: field_credits, scores
SELECT rule_name, field, count(*) AS n_keys, count(*) FILTER (credit = 0) AS n_missing,
       n_missing / n_keys AS missing_share, sum(weight * (1 - credit))::BIGINT AS lost_weight,
       count(*) FILTER (missing = [field]) AS n_only_gap,
       (row_number() OVER (PARTITION BY rule_name ORDER BY lost_weight DESC, field))::INTEGER AS place
FROM field_credits JOIN scores USING (tpt_id_key, rule_name)
GROUP BY rule_name, field
