-- uses: scores
SELECT tpt_id_key, rule_name, earned, possible, score, missing_fields FROM scores
