-- uses: scored_loans
SELECT naics_sector, count(*) AS total_loans,
    round_even(sum(loan_amount) * 100, 0) / 100 AS total_portfolio_amount,
    round_even(sum(expected_loss) * 100, 0) / 100 AS total_expected_loss,
    round_even(sum(expected_loss) / nullif(sum(loan_amount), 0) * 100 * 100, 0) / 100
        AS expected_loss_ratio_pct
FROM scored_loans
GROUP BY 1
