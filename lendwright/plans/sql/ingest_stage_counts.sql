-- uses: parsed_records
SELECT count(*) AS rows_read,
    count(*) FILTER (NOT kept) AS rows_dropped,
    count(*) FILTER (kept) AS rows_kept,
    count(*) FILTER (kept AND status <> 'current') AS resolved_loans,
    count(*) FILTER (kept AND status = 'default') AS defaulted_loans,
    defaulted_loans / nullif(resolved_loans, 0) * 100 AS default_rate_pct
FROM parsed_records
WHERE source = 'file'
