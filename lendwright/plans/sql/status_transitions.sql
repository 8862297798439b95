-- uses: loan_status_history
SELECT last_day(date_trunc('quarter', s.valid_from) + INTERVAL 2 MONTH) AS quarter_end,
    earlier.status AS from_status, s.status AS to_status, count(*) AS transitions,
    count(*) FILTER (s.valid_to IS NULL) AS still_standing
FROM loan_status_history s
LEFT JOIN loan_status_history earlier ON earlier.loan_id = s.loan_id AND earlier.spell = s.spell - 1
WHERE s.valid_from IS NOT NULL
GROUP BY ALL
