-- uses: usable_updates, input_scores
WITH quarters AS (
    SELECT DISTINCT last_day(date_trunc('quarter', as_of_date) + INTERVAL 2 MONTH) AS quarter_end
    FROM loan_updates
), portfolios AS (
    SELECT *
    FROM (SELECT * FROM loan_book UNION ALL BY NAME SELECT * FROM usable_updates)
    JOIN quarters ON as_of_date IS NULL OR as_of_date <= quarter_end
    QUALIFY row_number() OVER (
        PARTITION BY quarter_end, loan_id ORDER BY as_of_date DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT quarter_end, naics_sector, status, count(*) AS total_loans,
    sum(loan_amount) AS total_portfolio_amount, sum(expected_loss) AS total_expected_loss
FROM portfolios JOIN input_scores USING (loan_amount, term_months, naics_sector, state)
WHERE live
GROUP BY ALL
