-- The reasons given to each valid application, without their wording.
-- uses: application_scores, input_directions
SELECT application_id,
    row_number() OVER (PARTITION BY application_id ORDER BY place)::INTEGER AS position, factor,
    direction
FROM application_scores JOIN input_directions USING (loan_amount, term_months, naics_sector, state)
WHERE live AND accepted AND (factor = 'industry' OR direction <> 'neutral')
