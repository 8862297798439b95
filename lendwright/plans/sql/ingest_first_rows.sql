-- uses: clean_loans
SELECT * FROM clean_loans
WHERE loan_id IN (SELECT loan_id FROM raw_loans ORDER BY loan_id LIMIT 100000)
