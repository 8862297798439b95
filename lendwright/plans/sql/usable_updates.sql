-- The updates that cleaning keeps, each once.
-- uses: parsed_records
SELECT loan_id, borr_name, coalesce(program, '7A') AS program, loan_amount, naics_sector, state,
    term_months, approval_date, status, update_id, as_of_date
FROM parsed_records
WHERE source = 'feed' AND kept
