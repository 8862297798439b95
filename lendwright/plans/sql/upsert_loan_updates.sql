-- uses: updated_loans
SELECT u.* EXCLUDE (as_of_date),
    CASE WHEN b.loan_id IS NULL THEN 'inserted'
        WHEN (u.borr_name, u.program, u.loan_amount, u.naics_sector, u.state, u.term_months,
                u.approval_date, u.status)
            = (b.borr_name, b.program, b.loan_amount, b.naics_sector, b.state, b.term_months,
                b.approval_date, b.status) THEN 'unchanged'
        ELSE 'updated' END AS change_type
FROM updated_loans u LEFT JOIN loan_book b ON b.loan_id = u.loan_id
