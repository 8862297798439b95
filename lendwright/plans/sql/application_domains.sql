WITH codes AS (
    SELECT 'state' AS dimension, state AS value, state AS label FROM loan_book
    UNION
    SELECT 'naics_sector', naics_sector, naics_sector || ' - ' || coalesce(industry_name, '')
    FROM loan_book LEFT JOIN industry_names USING (naics_sector)
    WHERE naics_sector <> 'Unknown'
)
SELECT dimension, value,
    row_number() OVER (PARTITION BY dimension ORDER BY value)::INTEGER AS position, label
FROM codes
