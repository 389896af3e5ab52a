-- uses: catalog_rows
SELECT DISTINCT tpt_id_key, status_code
FROM catalog_rows
WHERE field_testing_type = '1' AND tpt_id_key[10:] = 'ADR' AND field_year = '2022' AND status_code IN ('0', '1')
