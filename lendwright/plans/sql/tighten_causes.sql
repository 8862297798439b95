-- uses: segment_actions
SELECT naics_sector, state, rate AS default_rate_pct, loss AS total_expected_loss,
    threshold AS loss_threshold,
    CASE WHEN rate > 13 AND loss >= threshold THEN 'both' WHEN rate > 13 THEN 'rate' ELSE 'loss' END
        AS cause
FROM segment_actions
WHERE live AND recommended_action = 'Tighten'
