-- uses: scored_loans
SELECT naics_sector, sum(loan_amount) AS portfolio_amt, sum(expected_loss) AS expected_loss,
    industry_name AS industry
FROM scored_loans LEFT JOIN industry_names USING (naics_sector)
GROUP BY ALL
