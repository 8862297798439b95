-- The loaded loans that have a usable status date, with their age on that date.
-- uses: parsed_records, date_values
SELECT r.*, ((value - approval_date) // 30)::INTEGER AS age_months
FROM parsed_records r JOIN date_values ON text = statusdate
WHERE source = 'file' AND kept AND value >= approval_date
