-- uses: code_rankings
SELECT * EXCLUDE (state) FROM code_rankings WHERE state IS NULL
