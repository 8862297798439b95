-- uses: parsed_records, input_scores
WITH lenders AS (
    SELECT coalesce(nullif(
            upper(regexp_replace(bankname, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), ''
        ), 'Unknown') AS lender,
        count(*) AS total_loans, count(*) FILTER (status = 'default') AS defaulted_loans,
        count(*) FILTER (status <> 'current') AS resolved_loans,
        sum(loan_amount) AS total_portfolio_amount, sum(expected_loss) AS total_expected_loss,
        coalesce(defaulted_loans * 100 / nullif(resolved_loans, 0), 0) AS default_rate_pct,
        coalesce(sum(predicted_pd) FILTER (status <> 'current'), 0) AS risk
    FROM parsed_records JOIN input_scores USING (loan_amount, term_months, naics_sector, state)
    WHERE source = 'file' AND kept AND live
    GROUP BY 1
)
SELECT * EXCLUDE (risk),
    sum(defaulted_loans) OVER () * risk / nullif(sum(risk) OVER (), 0) AS expected_defaults,
    defaulted_loans / nullif(expected_defaults, 0) AS default_ratio
FROM lenders
