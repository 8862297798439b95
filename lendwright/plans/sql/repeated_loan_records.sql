-- uses: clean_loans
SELECT loan_id, min(loan_id) OVER same AS first_loan_id,
    row_number() OVER (same ORDER BY loan_id) AS copy_number, count(*) OVER same AS copies,
    loan_amount
FROM clean_loans
WINDOW same AS (
    PARTITION BY borr_name, program, loan_amount, naics_sector, state, term_months, approval_date,
        status
)
QUALIFY copy_number > 1
