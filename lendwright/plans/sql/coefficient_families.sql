-- uses: saved_models, model_coefficients
SELECT model_version,
    CASE WHEN starts_with(feature, 'naics_sector_') THEN 'industry_impact'
        WHEN starts_with(feature, 'state_') THEN 'state_impact' ELSE 'numerical' END AS family,
    regexp_replace(feature, '^(naics_sector_|state_)', '') AS level, coefficient,
    means[list_position(['loan_amount', 'term_months'], feature)] AS mean,
    scales[list_position(['loan_amount', 'term_months'], feature)] AS scale
FROM model_coefficients
UNION ALL
SELECT model_version, 'intercept', 'intercept', intercept, NULL, NULL FROM saved_models
