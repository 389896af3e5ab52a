-- uses: calls
SELECT run_id, tpt_id_key, rule_name, ok,
       CASE WHEN ok THEN result ->> 'version' END AS version,
       CASE WHEN ok THEN number END AS score,
       CASE WHEN ok AND json_type(result, '$.missing_fields') = 'ARRAY'
            THEN array_to_string(list_sort(list_distinct(result ->> '$.missing_fields[*]')), '|') END AS missing_fields
FROM (
    SELECT *, json_extract(json, '$[0]."' || rule_name || '"') AS result,
           try_cast(result ->> 'score' AS DECIMAL(7, 4)) AS number,
           coalesce(http_status < 400 AND number IS NOT NULL
                    AND json_type(result, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AS ok
    FROM calls
    WHERE service = 'score'
)
