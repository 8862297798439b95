-- Every loan of the book under the live model.
-- uses: loan_scores
SELECT * FROM loan_scores WHERE live
