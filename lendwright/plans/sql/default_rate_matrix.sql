-- uses: grid_cells
SELECT * EXCLUDE (total_expected_loss) FROM grid_cells
