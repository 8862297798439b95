-- uses: parsed_records
SELECT loan_id,
    CASE WHEN approvaldate IS NULL THEN 'missing_date'
        WHEN approval_date IS NULL THEN 'bad_date' ELSE 'nan_amount' END AS reason,
    approvaldate, grossapproval
FROM parsed_records
WHERE source = 'file' AND NOT kept
