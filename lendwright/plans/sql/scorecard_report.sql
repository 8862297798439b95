-- uses: segment_scorecard
SELECT state, naics_sector, industry_name, total_loans AS loan_count,
    format('${:,.2f}', total_portfolio_amount + 0) AS portfolio_size,
    format('${:,.2f}', total_expected_loss + 0) AS expected_loss,
    format('{:.2f}%', observed_default_rate_pct) AS default_rate,
    format('{:.2f}%', expected_loss_ratio_pct + 0) AS expected_loss_ratio,
    recommended_action
FROM segment_scorecard LEFT JOIN industry_names USING (naics_sector)
