-- uses: parsed_records, amount_values
SELECT naics_sector, count(*) AS defaulted_loans, count(value) AS measured_loans,
    coalesce(sum(loan_amount) FILTER (value IS NOT NULL), 0) AS measured_amount,
    coalesce(sum(least(greatest(value, 0), loan_amount)) FILTER (value IS NOT NULL), 0)
        AS realized_loss,
    realized_loss * 100 / nullif(measured_amount, 0) AS loss_given_default_pct
FROM parsed_records LEFT JOIN amount_values ON text = chargeoffamount
WHERE source = 'file' AND kept AND status = 'default' AND loan_amount > 0
GROUP BY 1
