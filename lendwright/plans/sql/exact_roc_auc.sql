-- The area by the Mann-Whitney rank sum, tied scores sharing their mean rank.
-- uses: loan_scores
WITH ranked AS (
    SELECT model_version, status,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM loan_scores
    WHERE status <> 'current'
    WINDOW by_score AS (PARTITION BY model_version ORDER BY predicted_pd)
)
SELECT model_version, count(*) FILTER (status = 'default') AS defaulted_loans,
    count(*) FILTER (status = 'paid-in-full') AS paid_loans,
    (sum(mean_rank) FILTER (status = 'default') - defaulted_loans * (defaulted_loans + 1) / 2)
        / nullif(defaulted_loans * paid_loans, 0) AS roc_auc
FROM model_files LEFT JOIN ranked USING (model_version)
GROUP BY 1
