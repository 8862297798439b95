-- uses: parsed_records
WITH cells AS (
    SELECT unnest(['naicscode', 'borrstate', 'loanstatus']) AS column_name,
        unnest([naicscode, borrstate, loanstatus]) AS text,
        unnest([naics_sector, state, status]) AS cleaned_value
    FROM parsed_records
    WHERE source = 'file'
)
SELECT column_name, coalesce(text, '') AS raw_value, cleaned_value, count(*) AS records
FROM cells
GROUP BY ALL
