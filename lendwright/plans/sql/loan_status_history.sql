-- uses: usable_updates
WITH timeline AS (
    SELECT loan_id, as_of_date, arg_max(status, update_id) AS status
    FROM usable_updates GROUP BY ALL
    UNION ALL
    SELECT loan_id, NULL, status
    FROM loan_book WHERE loan_id IN (SELECT loan_id FROM usable_updates)
), starts AS (
    SELECT * FROM timeline
    QUALIFY status IS DISTINCT FROM lag(status) OVER (
        PARTITION BY loan_id ORDER BY as_of_date NULLS FIRST
    )
)
SELECT loan_id, row_number() OVER in_order::INTEGER AS spell, status, as_of_date AS valid_from,
    lead(as_of_date) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY loan_id ORDER BY as_of_date NULLS FIRST)
