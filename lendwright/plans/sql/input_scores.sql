-- Each saved model's score for every amount, term, sector and state that occur together.
-- uses: saved_models, parsed_records
WITH inputs AS (
    SELECT loan_amount, term_months, naics_sector, state FROM loan_book
    UNION SELECT loan_amount, term_months, naics_sector, state FROM applications
    UNION SELECT loan_amount, term_months, naics_sector, state FROM parsed_records
)
SELECT model_version, live, inputs.*,
    coalesce(coefficients['naics_sector_' || naics_sector], 0) AS sector_coefficient,
    coalesce(coefficients['state_' || state], 0) AS state_coefficient,
    1 / (1 + exp(-(intercept
        + coalesce(coefficients['loan_amount'], 0) * ((loan_amount - means[1]) / scales[1])
        + coalesce(coefficients['term_months'], 0) * ((term_months - means[2]) / scales[2])
        + sector_coefficient + state_coefficient))) AS predicted_pd,
    predicted_pd * loan_amount AS expected_loss
FROM inputs, saved_models
