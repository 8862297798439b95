-- uses: parsed_records
SELECT loan_id, approval_date FROM parsed_records WHERE source = 'file'
