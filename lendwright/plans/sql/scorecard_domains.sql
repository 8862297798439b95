-- uses: segment_scorecard
WITH choices AS (
    SELECT 'state' AS dimension, state AS value FROM segment_scorecard
    UNION SELECT 'naics_sector', naics_sector FROM segment_scorecard
    UNION SELECT 'recommended_action', recommended_action FROM segment_scorecard
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value)::INTEGER AS position
FROM choices
UNION ALL
SELECT unnest(['state', 'naics_sector', 'recommended_action']), 'All', 0
