-- uses: application_decisions, reason_directions
SELECT application_id, predicted_pd, expected_loss, segment_default_rate_pct, segment_action,
    decision,
    CASE decision WHEN 'Tighten' THEN 'TIGHTEN (DECLINE / ENHANCED VETTING)'
        WHEN 'Grow' THEN 'GROW (PRE-APPROVE / EXPEDITE)' ELSE 'MAINTAIN (STANDARD VETTING)' END
        AS decision_label,
    string_agg(factor || ':' || direction, ',' ORDER BY position) AS reasons
FROM application_decisions JOIN reason_directions USING (application_id)
WHERE live
GROUP BY ALL
