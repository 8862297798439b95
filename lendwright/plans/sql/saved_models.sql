-- The saved models' parameters; the one with the highest version is live.
SELECT model_version, model_version = max(model_version) OVER () AS live,
    (document ->> 'intercept')::DOUBLE AS intercept,
    (document -> 'coef_dict')::MAP(VARCHAR, DOUBLE) AS coefficients,
    (document -> 'scaler_mean')::DOUBLE[] AS means,
    (document -> 'scaler_scale')::DOUBLE[] AS scales
FROM model_files
