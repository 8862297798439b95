-- uses: scored_loans
SELECT loan_id, naics_sector, state, status, loan_amount, predicted_pd, expected_loss
FROM scored_loans
