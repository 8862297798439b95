-- uses: scored_loans
SELECT upper(regexp_replace(borr_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS borrower,
    count(*) AS total_loans, count(*) FILTER (status = 'default') AS defaulted_loans,
    count(DISTINCT state) AS states, sum(loan_amount) AS total_amount,
    coalesce(sum(loan_amount) FILTER (status = 'current'), 0) AS open_amount,
    coalesce(sum(expected_loss) FILTER (status = 'current'), 0) AS open_expected_loss,
    min(approval_date) AS first_approval, max(approval_date) AS last_approval
FROM scored_loans
WHERE borrower NOT IN ('', 'UNKNOWN BORROWER')
GROUP BY 1
HAVING count(*) > 1
