-- Which way each of the four factors moves the live model's risk, for every scored input.
-- uses: input_scores
SELECT loan_amount, term_months, naics_sector, state, unnest([1, 2, 3, 4]) AS place,
    unnest(['industry', 'term', 'amount', 'state']) AS factor,
    unnest([
        CASE WHEN sector_coefficient > 0.3e0 THEN 'raises'
            WHEN sector_coefficient < -0.3e0 THEN 'lowers' ELSE 'neutral' END,
        CASE WHEN term_months <= 60 THEN 'raises'
            WHEN term_months >= 240 THEN 'lowers' ELSE 'neutral' END,
        CASE WHEN loan_amount < 100000 THEN 'raises'
            WHEN loan_amount > 1000000 THEN 'lowers' ELSE 'neutral' END,
        CASE WHEN state_coefficient > 0.15e0 THEN 'raises'
            WHEN state_coefficient < -0.15e0 THEN 'lowers' ELSE 'neutral' END
    ]) AS direction
FROM input_scores
WHERE live
