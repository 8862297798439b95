-- Every application, once, under every saved model.
-- uses: input_scores, validate_applications
SELECT application_id, submitted_at, accepted, s.*
FROM (SELECT DISTINCT * FROM applications) a
JOIN validate_applications USING (application_id)
JOIN input_scores s ON s.loan_amount IS NOT DISTINCT FROM a.loan_amount
    AND s.term_months IS NOT DISTINCT FROM a.term_months
    AND s.naics_sector IS NOT DISTINCT FROM a.naics_sector AND s.state IS NOT DISTINCT FROM a.state
