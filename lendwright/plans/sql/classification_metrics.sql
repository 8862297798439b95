-- uses: loan_scores
WITH counts AS (
    SELECT model_version,
        count(*) FILTER (predicted_pd > 0.5 AND status = 'default') AS tp,
        count(*) FILTER (predicted_pd > 0.5 AND status = 'paid-in-full') AS fp,
        count(*) FILTER (predicted_pd <= 0.5 AND status = 'default') AS fn,
        count(*) FILTER (predicted_pd <= 0.5 AND status = 'paid-in-full') AS tn
    FROM model_files LEFT JOIN loan_scores USING (model_version)
    GROUP BY 1
)
SELECT model_version, tp AS true_positives, fp AS false_positives, fn AS false_negatives,
    tn AS true_negatives, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM counts
