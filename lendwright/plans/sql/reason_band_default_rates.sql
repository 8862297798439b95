-- uses: input_directions
SELECT factor, direction, count(*) AS total_loans,
    count(*) FILTER (status = 'default') AS defaulted_loans,
    count(*) FILTER (status <> 'current') AS resolved_loans,
    coalesce(defaulted_loans * 100 / nullif(resolved_loans, 0), 0) AS default_rate_pct,
    default_rate_pct / (
        SELECT nullif(avg((status = 'default')::INTEGER) * 100, 0) FROM loan_book
        WHERE status <> 'current'
    ) AS lift
FROM loan_book JOIN input_directions USING (loan_amount, term_months, naics_sector, state)
GROUP BY 1, 2
