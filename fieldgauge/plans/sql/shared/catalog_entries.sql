-- uses: catalog_rows
SELECT tpt_id_key, doc_type, trial_year, count(*) OVER (PARTITION BY tpt_id_key) AS n_catalog_rows
FROM catalog_rows
QUALIFY row_number() OVER (PARTITION BY tpt_id_key ORDER BY trial_year DESC NULLS LAST, type_text DESC NULLS LAST) = 1
