-- uses: segment_scorecard
SELECT
    row_number() OVER (ORDER BY sum(s.total_expected_loss) DESC, naics_sector)::INTEGER AS position,
    naics_sector, industry_name, sum(s.total_expected_loss) AS total_expected_loss
FROM segment_scorecard s LEFT JOIN industry_names USING (naics_sector)
WHERE recommended_action = 'Tighten'
GROUP BY naics_sector, industry_name
QUALIFY position <= 3
