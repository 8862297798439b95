WITH features AS (
    SELECT 0 AS block, 'loan_amount' AS feature, avg(loan_amount) AS mean,
        coalesce(nullif(stddev_pop(loan_amount), 0), 1) AS scale, count(*) AS loans
    FROM loan_book
    UNION ALL
    SELECT 1, 'term_months', avg(term_months), coalesce(nullif(stddev_pop(term_months), 0), 1),
        count(*)
    FROM loan_book
    UNION ALL
    SELECT 2, 'naics_sector_' || naics_sector, NULL, NULL, count(*) FROM loan_book GROUP BY 2
    UNION ALL
    SELECT 3, 'state_' || state, NULL, NULL, count(*) FROM loan_book GROUP BY 2
)
SELECT row_number() OVER (ORDER BY block, feature)::INTEGER - 1 AS position, * EXCLUDE (block)
FROM features
