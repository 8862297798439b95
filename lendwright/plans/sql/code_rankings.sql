-- The ranking of the sectors, whose state is null, and that of the states, whose sector is.
WITH totals AS (
    SELECT naics_sector, state, count(*) AS loans, sum(loan_amount) AS amount,
        count(*) FILTER (status = 'default') AS defaults,
        count(*) FILTER (status <> 'current') AS resolved,
        coalesce(defaults * 100 / nullif(resolved, 0), 0) AS rate
    FROM loan_book
    GROUP BY GROUPING SETS (naics_sector, state)
)
SELECT naics_sector, state, loans AS total_loans, defaults AS defaulted_loans,
    resolved AS resolved_loans, round(rate, 2) AS default_rate_pct,
    round(amount / loans, 2) AS avg_loan_amount, round(amount, 2) AS total_portfolio_amount,
    dense_rank() OVER (PARTITION BY state IS NULL ORDER BY rate DESC) AS risk_rank
FROM totals
