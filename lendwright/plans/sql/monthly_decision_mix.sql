-- uses: application_decisions
WITH mix AS (
    SELECT date_trunc('month', submitted_at)::DATE AS month, naics_sector, decision,
        count(*) AS applications, sum(loan_amount) AS requested_amount,
        sum(expected_loss) AS expected_loss
    FROM application_decisions
    WHERE live
    GROUP BY ALL
)
SELECT *,
    mix.applications * 100 / sum(mix.applications) OVER (PARTITION BY month, naics_sector)
        AS share_pct
FROM mix
