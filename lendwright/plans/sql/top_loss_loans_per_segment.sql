-- uses: scored_loans, segment_scorecard
SELECT naics_sector, state,
    row_number() OVER (
        PARTITION BY naics_sector, state ORDER BY expected_loss DESC, loan_id
    )::INTEGER AS position,
    loan_id, borr_name, loan_amount, expected_loss
FROM scored_loans JOIN segment_scorecard USING (naics_sector, state)
WHERE status = 'current' AND recommended_action = 'Tighten'
QUALIFY position <= 10
