-- uses: present_documents AS subjects, variant_credits
SELECT * EXCLUDE (variant, run_id) FROM variant_credits WHERE variant = 'present'
