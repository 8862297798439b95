-- Every loan of the book under every saved model.
-- uses: input_scores
SELECT * FROM loan_book JOIN input_scores USING (loan_amount, term_months, naics_sector, state)
