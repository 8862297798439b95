-- uses: grid_cells
SELECT * EXCLUDE (observed_default_rate_pct) FROM grid_cells
