-- Every valid application as each saved model, with its own scorecard, would decide it.
-- uses: application_scores, segment_actions
SELECT a.*,
    coalesce(round_even(rate * 100, 0) / 100, predicted_pd * 100) AS segment_default_rate_pct,
    coalesce(recommended_action, 'Maintain') AS segment_action,
    CASE WHEN predicted_pd * 100 > 13 OR segment_action = 'Tighten' THEN 'Tighten'
        WHEN predicted_pd * 100 < 6 AND segment_action = 'Grow' THEN 'Grow' ELSE 'Maintain' END
        AS decision
FROM application_scores a LEFT JOIN segment_actions USING (model_version, naics_sector, state)
WHERE accepted
