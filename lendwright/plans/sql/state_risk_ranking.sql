-- uses: code_rankings
SELECT * EXCLUDE (naics_sector) FROM code_rankings WHERE naics_sector IS NULL
