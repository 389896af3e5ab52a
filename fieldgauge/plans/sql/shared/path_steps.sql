-- uses: mapped_paths
-- Follows every mapped path through the documents in `subjects`, one member at a time.
WITH RECURSIVE walk AS (
    SELECT s.run_id, s.tpt_id_key, s.rule_name, p.path, string_split(p.path, '.')[2:] AS rest,
           s.document AS value, '' AS location,
           coalesce(list_contains(s.document ->> '$.keywords[*]', 'CROPSAFETY'), false) AS crop_safety,
           false AS ph_assessment
    FROM subjects s JOIN mapped_paths p USING (rule_name)
    WHERE p.is_selected OR p.is_container
    UNION ALL
    SELECT run_id, tpt_id_key, rule_name, path, rest[2:], child,
           concat(location, CASE WHEN location <> '' THEN '.' END, rest[1], '[' || position || ']'),
           crop_safety,
           ph_assessment OR coalesce(
               rest[1] = 'plannedAssessments' AND starts_with(child ->> 'standardEvaluationId', 'PH'), false)
    FROM (
        SELECT * EXCLUDE (value, member),
               unnest(CASE WHEN fans_out THEN json_extract(member, '$[*]') ELSE [member] END) AS child,
               unnest(CASE WHEN fans_out THEN range(json_array_length(member)::BIGINT) ELSE [NULL] END) AS position
        FROM (
            SELECT *, json_extract(value, '$.' || rest[1]) AS member,
                   len(rest) > 1 AND json_array_length(member) > 0 AS fans_out
            FROM walk
            WHERE len(rest) > 0 AND json_type(value) = 'OBJECT'
        )
    )
)
SELECT walk.*, coalesce(json_type(value), 'NULL') AS type, p.field, p.is_selected, p.is_container
FROM walk JOIN mapped_paths p USING (rule_name, path)
