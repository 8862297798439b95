WITH months AS (
    SELECT naics_sector, date_trunc('month', approval_date)::DATE AS month, count(*) AS loans,
        count(*) FILTER (status = 'default') AS defaults,
        count(*) FILTER (status <> 'current') AS resolved, sum(loan_amount) AS amount
    FROM loan_book
    GROUP BY ALL
), cohorts AS (
    SELECT m.naics_sector, m.month, m.loans AS month_loans,
        sum(c.defaults)::BIGINT AS defaulted_loans, sum(c.resolved)::BIGINT AS resolved_loans,
        sum(c.amount) AS cohort_amount,
        coalesce(defaulted_loans * 100 / nullif(resolved_loans, 0), 0) AS default_rate_pct
    FROM months m
    JOIN months c ON c.naics_sector = m.naics_sector
        AND date_diff('month', c.month, m.month) BETWEEN 0 AND 11
    GROUP BY 1, 2, 3
)
SELECT *, dense_rank() OVER (PARTITION BY month ORDER BY default_rate_pct DESC) AS risk_rank
FROM cohorts
