-- The records of the loan file and of the update feed, with missing-value markers as nulls.
WITH records AS (
    SELECT 'file' AS source, * FROM raw_loans
    UNION ALL BY NAME
    SELECT DISTINCT 'feed' AS source, * FROM loan_updates
)
SELECT source, loan_id, update_id, as_of_date,
    CASE WHEN COLUMNS(* EXCLUDE (source, loan_id, update_id, as_of_date, received_at)) NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
        '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN COLUMNS(* EXCLUDE (source, loan_id, update_id, as_of_date, received_at)) END
FROM records
