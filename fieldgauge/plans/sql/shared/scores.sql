-- uses: present_documents AS subjects, variant_scores
SELECT * EXCLUDE (variant, run_id) FROM variant_scores WHERE variant = 'present'
