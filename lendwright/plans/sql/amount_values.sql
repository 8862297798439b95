-- Every amount text that occurs, with its number and whether it spells "not a number".
-- uses: record_text
WITH texts AS (
    SELECT text,
        regexp_replace(translate(text, '$,', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS t
    FROM (
        SELECT grossapproval AS text FROM record_text UNION SELECT chargeoffamount FROM record_text
    )
)
SELECT text, regexp_full_match(lower(t), '[+-]?nan') AS is_nan,
    CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END AS value
FROM texts
