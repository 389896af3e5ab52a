-- uses: records
SELECT tpt_id_key, coalesce(c.n, 0) AS n_catalog_rows, coalesce(d.n, 0) AS n_documents, coalesce(r.n, 0) AS n_records,
       CASE WHEN c.n IS NULL THEN 'not_in_catalog' WHEN d.n IS NULL THEN 'no_document'
            WHEN c.n > 1 THEN 'catalog_duplicate' WHEN d.n > 1 THEN 'document_duplicate'
            WHEN r.n IS NULL THEN 'never_stored' ELSE 'covered' END AS state
FROM (SELECT tpt_id_key, count(*) AS n FROM field_testing WHERE tpt_id_key IS NOT NULL GROUP BY ALL) c
FULL JOIN (
    SELECT tptIdKey AS tpt_id_key, count(*) AS n
    FROM (SELECT tptIdKey FROM plan_documents UNION ALL SELECT tptIdKey FROM trial_documents)
    GROUP BY ALL
) d USING (tpt_id_key)
FULL JOIN (SELECT tpt_id_key, count(*) AS n FROM records GROUP BY ALL) r USING (tpt_id_key)
