WITH deliveries AS (
    SELECT 'applications' AS feed, application_id AS id, received_at,
        received_at::DATE - submitted_at::DATE AS days_late
    FROM applications
    UNION ALL
    SELECT 'loan_updates', update_id, received_at, received_at::DATE - as_of_date FROM loan_updates
)
SELECT feed, date_trunc('month', received_at)::DATE AS month, count(DISTINCT id) AS messages,
    count(*) - messages AS repeated_deliveries,
    count(DISTINCT id) FILTER (days_late > 1) AS late_messages,
    max(days_late)::INTEGER AS max_days_late
FROM deliveries
GROUP BY 1, 2
