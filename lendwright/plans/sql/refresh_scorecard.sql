-- uses: segment_scorecard, updated_loans, input_scores
WITH segments AS (
    SELECT naics_sector, state, count(*) AS loans, sum(expected_loss) AS loss,
        coalesce(count(*) FILTER (status = 'default') * 100
            / nullif(count(*) FILTER (status <> 'current'), 0), 0) AS rate
    FROM updated_loans JOIN input_scores USING (loan_amount, term_months, naics_sector, state)
    WHERE live
    GROUP BY ALL
), rebuilt AS (
    SELECT *, if(count(*) OVER () > 10, quantile_cont(loss, 0.9) OVER (), 1e9) AS threshold,
        CASE WHEN rate > 13 OR loss >= threshold THEN 'Tighten' WHEN rate < 6 THEN 'Grow'
            ELSE 'Maintain' END AS new_action
    FROM segments
)
SELECT naics_sector, state, total_loans AS old_loans, loans AS new_loans,
    observed_default_rate_pct AS old_default_rate_pct,
    round_even(rate * 100, 0) / 100 AS new_default_rate_pct,
    total_expected_loss AS old_expected_loss, round_even(loss * 100, 0) / 100 AS new_expected_loss,
    recommended_action AS old_action, new_action,
    old_action IS DISTINCT FROM new_action AS action_changed
FROM segment_scorecard FULL JOIN rebuilt USING (naics_sector, state)
