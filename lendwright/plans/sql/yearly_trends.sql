SELECT year(approval_date)::INTEGER AS year, count(*) AS total_loans,
    sum(loan_amount) AS total_portfolio,
    count(*) FILTER (status = 'default') AS defaulted_loans,
    count(*) FILTER (status <> 'current') AS resolved_loans,
    coalesce(defaulted_loans / nullif(resolved_loans, 0) * 100, 0) AS default_rate
FROM loan_book
GROUP BY 1
