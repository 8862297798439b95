-- uses: application_decisions, saved_models
WITH declined AS (
    SELECT * FROM application_decisions WHERE live AND decision = 'Tighten'
), offers AS (
    SELECT application_id, term::INTEGER AS offered_term,
        1 / (1 + exp(-(intercept
            + coalesce(coefficients['loan_amount'], 0) * ((loan_amount - means[1]) / scales[1])
            + coalesce(coefficients['term_months'], 0) * ((term - means[2]) / scales[2])
            + sector_coefficient + state_coefficient))) AS offered_pd,
        offered_pd * loan_amount AS offered_expected_loss,
        CASE WHEN offered_pd * 100 < 6 AND segment_action = 'Grow' THEN 'Grow' ELSE 'Maintain' END
            AS offered_decision
    FROM declined JOIN saved_models USING (model_version), range(12, 361, 12) terms(term)
    WHERE segment_action <> 'Tighten' AND offered_pd * 100 <= 13
    QUALIFY row_number()
        OVER (PARTITION BY application_id ORDER BY abs(term - term_months), term) = 1
)
SELECT application_id, term_months AS requested_term, predicted_pd AS requested_pd,
    CASE WHEN offered_term IS NOT NULL THEN 'offered'
        WHEN segment_action = 'Tighten' THEN 'segment_blocked' ELSE 'no_term' END AS outcome,
    offered_term, offered_pd, offered_expected_loss, offered_decision
FROM declined LEFT JOIN offers USING (application_id)
