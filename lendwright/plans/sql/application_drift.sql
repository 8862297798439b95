-- uses: application_scores, scored_loans
WITH inputs AS (
    SELECT date_trunc('month', submitted_at)::DATE AS month, * FROM application_scores
    WHERE live AND accepted
    UNION ALL BY NAME
    SELECT * FROM scored_loans
), binned AS (
    SELECT month,
        unnest(['naics_sector', 'state', 'loan_amount', 'term_months', 'predicted_pd']) AS feature,
        unnest([
            naics_sector, state,
            CASE WHEN loan_amount < 100000 THEN 'low'
                WHEN loan_amount > 1000000 THEN 'high' ELSE 'middle' END,
            CASE WHEN term_months <= 60 THEN 'low'
                WHEN term_months >= 240 THEN 'high' ELSE 'middle' END,
            CASE WHEN predicted_pd < 0.06e0 THEN 'low'
                WHEN predicted_pd > 0.13e0 THEN 'high' ELSE 'middle' END
        ]) AS bin
    FROM inputs
), shares AS (
    SELECT month, feature, bin, sum(count(*)) OVER (PARTITION BY month, feature)::BIGINT AS total,
        greatest(count(*) / total, 0.0001) AS share
    FROM binned
    GROUP BY 1, 2, 3
)
SELECT m.month, m.feature, m.total AS applications,
    sum((coalesce(a.share, 0.0001) - b.share) * ln(coalesce(a.share, 0.0001) / b.share))
        AS stability_index
FROM (SELECT DISTINCT month, feature, total FROM shares WHERE month IS NOT NULL) m
JOIN shares b ON b.month IS NULL AND b.feature = m.feature
LEFT JOIN shares a ON a.month = m.month AND a.feature = m.feature AND a.bin = b.bin
GROUP BY ALL
