-- uses: key_outcomes
WITH changed AS (
    SELECT *, rule_name IN ('TDCompleteness_0', 'TDCompleteness_1') AS enabled FROM key_outcomes
    WHERE tpt_id_key IN (
        SELECT tpt_id_key FROM change_log
        WHERE create_date BETWEEN '2024-01-17 00:00:00+00' AND '2024-01-17 16:00:00+00')
)
SELECT * EXCLUDE (enabled) FROM changed WHERE enabled
UNION BY NAME
SELECT tpt_id_key, 'none' AS rule_name, doc_type, trial_year, 'unrouted' AS outcome FROM changed WHERE NOT enabled
