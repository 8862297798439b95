-- uses: scored_loans
SELECT count(*) AS total_loans, coalesce(sum(loan_amount), 0) AS total_portfolio_amount,
    avg(loan_amount) AS avg_loan_amount,
    avg((status = 'default')::INTEGER) FILTER (status <> 'current') * 100 AS default_rate_pct,
    coalesce(sum(expected_loss), 0) AS total_expected_loss,
    total_expected_loss / nullif(total_portfolio_amount, 0) * 100 AS expected_loss_ratio_pct
FROM scored_loans
