-- uses: loan_lifetimes
WITH loans AS (
    SELECT year(approval_date)::INTEGER AS vintage, age_months, status FROM loan_lifetimes
), events AS (
    SELECT vintage, age_months,
        (SELECT count(*) FROM loans l WHERE l.vintage = d.vintage AND l.age_months >= d.age_months)
            AS at_risk,
        count(*) AS defaults
    FROM loans d
    WHERE status = 'default'
    GROUP BY 1, 2
)
SELECT *,
    product(1 - defaults / at_risk) OVER (PARTITION BY vintage ORDER BY age_months) AS survival
FROM events
