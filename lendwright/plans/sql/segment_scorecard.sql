-- uses: segment_actions
SELECT naics_sector, state, loans AS total_loans,
    round_even(amount * 100, 0) / 100 AS total_portfolio_amount,
    round_even(loss * 100, 0) / 100 AS total_expected_loss,
    defaults AS defaulted_loans, resolved AS resolved_loans,
    round_even(rate * 100, 0) / 100 AS observed_default_rate_pct,
    round_even(amount / loans * 100, 0) / 100 AS avg_loan_size,
    round_even(loss * 100 / nullif(amount, 0) * 100, 0) / 100 AS expected_loss_ratio_pct,
    recommended_action
FROM segment_actions
WHERE live
