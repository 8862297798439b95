SELECT *, amount_ok AND term_ok AND sector_ok AND state_ok AS accepted
FROM (
    SELECT DISTINCT application_id,
        (loan_amount BETWEEN 5000 AND 5000000) IS TRUE AS amount_ok,
        (term_months BETWEEN 12 AND 360) IS TRUE AS term_ok,
        (naics_sector IN (SELECT naics_sector FROM loan_book) AND naics_sector <> 'Unknown') IS TRUE
            AS sector_ok,
        (state IN (SELECT state FROM loan_book)) IS TRUE AS state_ok
    FROM applications
)
