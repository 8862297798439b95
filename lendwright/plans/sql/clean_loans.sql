-- The loans that a load of the whole file keeps.
-- uses: parsed_records
SELECT loan_id, borr_name, coalesce(program, '7A') AS program, loan_amount, naics_sector, state,
    term_months, approval_date, status
FROM parsed_records
WHERE source = 'file' AND kept
