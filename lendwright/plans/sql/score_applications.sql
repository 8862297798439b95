-- uses: application_scores
SELECT application_id, sector_coefficient, state_coefficient, predicted_pd, expected_loss
FROM application_scores
WHERE live
