-- uses: scored_loans
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY predicted_pd DESC, loan_id) - 1 AS i,
        count(*) OVER () AS n
    FROM scored_loans
    WHERE status <> 'current'
), deciles AS (
    SELECT (1 + 10 * i // n)::INTEGER AS decile, count(*) AS resolved_loans,
        count(*) FILTER (status = 'default') AS defaulted_loans, avg(predicted_pd) AS mean_pd,
        defaulted_loans / resolved_loans AS default_share, sum(expected_loss) AS expected_loss,
        coalesce(sum(loan_amount) FILTER (status = 'default'), 0) AS defaulted_amount
    FROM numbered
    GROUP BY 1
)
SELECT *,
    sum(defaulted_loans) OVER (ORDER BY decile) / nullif(sum(defaulted_loans) OVER (), 0)
        AS captured_share
FROM deciles
