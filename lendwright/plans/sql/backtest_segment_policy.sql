-- uses: parsed_records, input_scores, date_values
WITH loans AS (
    SELECT r.*, expected_loss, year(approval_date)::INTEGER AS year,
        CASE WHEN value >= approval_date THEN year(value) END AS outcome_year
    FROM parsed_records r
    JOIN input_scores USING (loan_amount, term_months, naics_sector, state)
    LEFT JOIN date_values ON text = statusdate
    WHERE source = 'file' AND kept AND live
), known AS (
    SELECT years.year, naics_sector, state, sum(expected_loss) AS loss,
        coalesce(count(*) FILTER (status = 'default' AND outcome_year < years.year) * 100
            / nullif(count(*) FILTER (status <> 'current' AND outcome_year < years.year), 0), 0)
            AS rate
    FROM (SELECT DISTINCT year FROM loans) years JOIN loans ON loans.year < years.year
    GROUP BY 1, 2, 3
), actions AS (
    SELECT year, naics_sector, state,
        CASE WHEN count(*) OVER card > 10 THEN quantile_cont(loss, 0.9) OVER card ELSE 1e9 END
            AS threshold,
        CASE WHEN rate > 13 OR loss >= threshold THEN 'Tighten' WHEN rate < 6 THEN 'Grow' END
            AS action
    FROM known
    WINDOW card AS (PARTITION BY year)
)
SELECT year, coalesce(action, 'Maintain') AS recommended_action,
    count(DISTINCT (naics_sector, state)) AS segments, count(*) AS total_loans,
    sum(loan_amount) AS total_portfolio_amount,
    count(*) FILTER (status = 'default') AS defaulted_loans,
    count(*) FILTER (status <> 'current') AS resolved_loans,
    coalesce(sum(loan_amount) FILTER (status = 'default'), 0) AS defaulted_amount,
    coalesce(defaulted_loans * 100 / nullif(resolved_loans, 0), 0) AS default_rate_pct
FROM loans LEFT JOIN actions USING (year, naics_sector, state)
GROUP BY 1, 2
