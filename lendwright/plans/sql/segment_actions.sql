-- Each saved model's scorecard of the book, unrounded.
-- uses: loan_scores
WITH segments AS (
    SELECT model_version, live, naics_sector, state, count(*) AS loans, sum(loan_amount) AS amount,
        sum(expected_loss) AS loss, count(*) FILTER (status = 'default') AS defaults,
        count(*) FILTER (status <> 'current') AS resolved,
        coalesce(defaults * 100 / nullif(resolved, 0), 0) AS rate
    FROM loan_scores
    GROUP BY 1, 2, 3, 4
)
SELECT *,
    CASE WHEN count(*) OVER model > 10 THEN quantile_cont(loss, 0.9) OVER model ELSE 1e9 END
        AS threshold,
    CASE WHEN rate > 13 OR loss >= threshold THEN 'Tighten' WHEN rate < 6 THEN 'Grow'
        ELSE 'Maintain' END AS recommended_action
FROM segments
WINDOW model AS (PARTITION BY model_version)
