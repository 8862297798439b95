-- uses: scored_loans
SELECT coalesce(l.naics_sector, 'All') AS naics_sector, coalesce(l.state, 'All') AS state,
    coalesce(year::VARCHAR, 'All') AS approval_year, count(*) AS total_loans,
    count(*) FILTER (status = 'default') AS defaulted_loans,
    count(*) FILTER (status <> 'current') AS resolved_loans,
    coalesce(defaulted_loans * 100 / nullif(resolved_loans, 0), 0) AS default_rate_pct,
    sum(loan_amount) AS total_portfolio_amount, sum(expected_loss) AS total_expected_loss
FROM (SELECT *, year(approval_date) AS year FROM scored_loans) l
GROUP BY CUBE (l.naics_sector, l.state, year)
HAVING count(*) > 0
