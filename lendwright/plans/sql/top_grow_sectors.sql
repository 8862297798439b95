-- uses: segment_scorecard
SELECT row_number() OVER (ORDER BY sum(s.total_loans) DESC, naics_sector)::INTEGER AS position,
    naics_sector, industry_name, sum(s.total_loans)::BIGINT AS total_loans
FROM segment_scorecard s LEFT JOIN industry_names USING (naics_sector)
WHERE recommended_action = 'Grow'
GROUP BY naics_sector, industry_name
QUALIFY position <= 3
