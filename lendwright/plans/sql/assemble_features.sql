-- uses: feature_dictionary
SELECT loan_id, (status = 'default')::INTEGER AS target,
    (loan_amount - amount.mean) / amount.scale AS scaled_amount,
    (term_months - term.mean) / term.scale AS scaled_term,
    sector.position AS sector_position, place.position AS state_position,
    (SELECT count(*)::INTEGER FROM feature_dictionary) AS width
FROM loan_book
JOIN feature_dictionary amount ON amount.feature = 'loan_amount'
JOIN feature_dictionary term ON term.feature = 'term_months'
JOIN feature_dictionary sector ON sector.feature = 'naics_sector_' || naics_sector
JOIN feature_dictionary place ON place.feature = 'state_' || state
WHERE status <> 'current'
