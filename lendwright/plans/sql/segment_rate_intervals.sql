WITH segments AS (
    SELECT naics_sector, state, count(*) FILTER (status = 'default') AS d,
        count(*) FILTER (status <> 'current') AS n, d / n AS p, 1.96e0 AS z
    FROM loan_book
    GROUP BY 1, 2
), wilson AS (
    SELECT *, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM segments
)
SELECT naics_sector, state, d AS defaulted_loans, n AS resolved_loans,
    CASE WHEN d = 0 THEN 0 ELSE (centre - margin) * 100 END AS lower_pct,
    CASE WHEN d = n THEN 100 ELSE (centre + margin) * 100 END AS upper_pct,
    CASE WHEN lower_pct > 13 THEN 'high' WHEN upper_pct < 6 THEN 'low'
        WHEN lower_pct >= 6 AND upper_pct <= 13 THEN 'middle' ELSE 'unclear' END AS evidence
FROM wilson
