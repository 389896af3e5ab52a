-- uses: scores
SELECT tpt_id_key, rule_name, CASE WHEN possible > 0 THEN 'scored' ELSE 'no_score' END AS outcome,
       CASE WHEN possible > 0 THEN earned END AS earned, nullif(possible, 0) AS possible, score,
       CASE WHEN possible > 0 THEN missing_fields END AS missing_fields
FROM scores
