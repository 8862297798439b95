-- uses: segment_scorecard
SELECT filter_id, naics_sector, state, total_loans, total_portfolio_amount, total_expected_loss,
    observed_default_rate_pct, expected_loss_ratio_pct, recommended_action
FROM scorecard_filters
JOIN segment_scorecard ON state_choice IN ('All', state) AND sector_choice IN ('All', naics_sector)
    AND action_choice IN ('All', recommended_action)
