-- uses: model_coefficients
SELECT feature, coefficient, abs(coefficient) AS abs_coefficient,
    row_number() OVER (ORDER BY abs(coefficient) DESC, feature)::INTEGER AS position
FROM model_coefficients
WHERE live
