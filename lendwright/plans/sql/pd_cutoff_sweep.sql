-- uses: scored_loans
SELECT cutoff::INTEGER AS cutoff_pct,
    count(*) FILTER (status = 'default') AS declined_defaults,
    count(*) FILTER (status = 'paid-in-full') AS declined_paid,
    coalesce(sum(loan_amount) FILTER (status = 'default'), 0) AS avoided_amount,
    coalesce(sum(loan_amount) FILTER (status = 'paid-in-full'), 0) AS forgone_amount,
    coalesce(declined_defaults / nullif(declined_defaults + declined_paid, 0), 0) AS "precision",
    coalesce(
        declined_defaults / nullif((SELECT count(*) FROM loan_book WHERE status = 'default'), 0), 0
    ) AS recall
FROM range(1, 100) cutoffs(cutoff) LEFT JOIN scored_loans ON predicted_pd * 100 > cutoff
GROUP BY cutoff
