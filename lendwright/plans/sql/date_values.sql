-- Every date text that occurs, with the date that it stands for.
-- uses: record_text
WITH texts AS (
    SELECT text, regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS t
    FROM (SELECT approvaldate AS text FROM record_text UNION SELECT statusdate FROM record_text)
), dates AS (
    SELECT text, CASE
        WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?') THEN try_strptime(t, '%Y-%m-%d')
        WHEN regexp_full_match(t, '\d{4}/\d\d?/\d\d?') THEN try_strptime(t, '%Y/%m/%d')
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d\d') THEN try_strptime(t, '%m/%d/%y')
        WHEN regexp_full_match(t, '\d\d?-[A-Za-z]{3}-\d{4}') THEN try_strptime(t, '%d-%b-%Y')
        WHEN regexp_full_match(t, '\d\d?-[A-Za-z]{3}-\d\d') THEN try_strptime(t, '%d-%b-%y')
        WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d')
        WHEN regexp_full_match(t, '[A-Za-z]+ \d\d?, \d{4}')
            THEN try_strptime(t, ['%B %d, %Y', '%b %d, %Y'])
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(left(t, 10), '%Y-%m-%d')
    END::DATE AS value
    FROM texts
)
SELECT * FROM dates WHERE year(value) BETWEEN 1678 AND 2261
