-- Every pairing of a state and a sector of the scorecard, with both heat-map measures.
-- uses: segment_scorecard
SELECT state, naics_sector, naics_sector || ' - ' || coalesce(industry_name, '') AS sector_label,
    coalesce(observed_default_rate_pct, 0) AS observed_default_rate_pct,
    coalesce(total_expected_loss, 0) AS total_expected_loss
FROM (
    SELECT state,
        unnest((SELECT list(DISTINCT naics_sector) FROM segment_scorecard)) AS naics_sector
    FROM (SELECT DISTINCT state FROM segment_scorecard)
)
LEFT JOIN segment_scorecard USING (state, naics_sector)
LEFT JOIN industry_names USING (naics_sector)
