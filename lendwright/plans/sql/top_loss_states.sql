-- uses: scored_loans
SELECT row_number() OVER (ORDER BY sum(expected_loss) DESC, state)::INTEGER AS position, state,
    sum(expected_loss) AS total_expected_loss
FROM scored_loans
GROUP BY state
QUALIFY position <= 3
