-- uses: parsed_records
SELECT loan_id, loan_amount, amount_parsed, term_months, term_parsed
FROM parsed_records
WHERE source = 'file'
