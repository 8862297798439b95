-- Every record with its clean values, and whether a load keeps it.
-- uses: record_text, date_values, amount_values
WITH trimmed AS (
    SELECT *,
        split_part(regexp_replace(naicscode, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '.', 1)
            AS code,
        upper(regexp_replace(borrstate, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS place,
        try_cast(trunc(try_cast(regexp_extract(
            terminmonths, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
        ) AS DOUBLE)) AS INTEGER) AS term
    FROM record_text
)
SELECT r.*,
    coalesce(borrname, 'Unknown Borrower') AS borr_name,
    CASE WHEN a.is_nan THEN NULL ELSE coalesce(a.value, 0) END AS loan_amount,
    a.value IS NOT NULL AS amount_parsed,
    CASE WHEN length(code) >= 2 AND code NOT LIKE '0%' THEN left(code, 2) ELSE 'Unknown' END
        AS naics_sector,
    CASE WHEN length(place) = 2 THEN place ELSE 'Unknown' END AS state,
    coalesce(term, 60) AS term_months,
    term IS NOT NULL AS term_parsed,
    d.value AS approval_date,
    CASE WHEN regexp_matches(upper(loanstatus), 'CHGOFF|DEFAULT') THEN 'default'
        WHEN regexp_matches(upper(loanstatus), 'P I F|PIF|PAID') THEN 'paid-in-full'
        ELSE 'current' END AS status,
    d.value IS NOT NULL AND a.is_nan IS NOT TRUE AS kept
FROM trimmed r
LEFT JOIN amount_values a ON a.text = r.grossapproval
LEFT JOIN date_values d ON d.text = r.approvaldate
