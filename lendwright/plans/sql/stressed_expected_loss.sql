-- uses: scored_loans
WITH stressed AS (
    SELECT *, odds_pct / 100 AS k, k * predicted_pd / (1 - predicted_pd + k * predicted_pd) AS p
    FROM scored_loans, unnest([100, 150, 200, 300]) scenarios(odds_pct)
    WHERE status = 'current'
)
SELECT odds_pct, naics_sector, count(*) AS open_loans, sum(loan_amount) AS open_amount,
    sum(p * loan_amount) AS stressed_loss, count(*) FILTER (p > 0.13e0) AS loans_above_limit
FROM stressed
GROUP BY ALL
