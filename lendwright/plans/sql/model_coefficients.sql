-- One row per saved model and feature.
-- uses: saved_models
SELECT * EXCLUDE (coefficients), unnest(map_keys(coefficients)) AS feature,
    unnest(map_values(coefficients)) AS coefficient
FROM saved_models
