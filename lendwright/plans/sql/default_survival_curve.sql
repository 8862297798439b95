-- uses: loan_lifetimes
WITH events AS (
    SELECT naics_sector, age_months,
        (
            SELECT count(*) FROM loan_lifetimes l
            WHERE l.naics_sector = d.naics_sector AND l.age_months >= d.age_months
        ) AS at_risk,
        count(*) AS defaults
    FROM loan_lifetimes d
    WHERE status = 'default'
    GROUP BY 1, 2
)
SELECT *,
    product(1 - defaults / at_risk) OVER (PARTITION BY naics_sector ORDER BY age_months) AS survival
FROM events
