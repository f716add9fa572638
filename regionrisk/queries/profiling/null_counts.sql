-- uses: panel_cells
SELECT column_name, count(*) AS null_count FROM panel_cells WHERE is_null GROUP BY ALL
