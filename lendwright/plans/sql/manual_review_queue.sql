-- uses: application_decisions
SELECT application_id, state, naics_sector, loan_amount, expected_loss,
    row_number() OVER (PARTITION BY state ORDER BY submitted_at, application_id) AS queue_position
FROM application_decisions
WHERE live AND segment_action = 'Tighten' AND loan_amount > 500000
