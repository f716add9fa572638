-- uses: panel_cells
SELECT a.column_name AS column_a, b.column_name AS column_b,
    count(*) FILTER (a.is_null <> b.is_null) AS mismatch_count, sqrt(mismatch_count) AS distance
FROM panel_cells a JOIN panel_cells b ON a.row_no = b.row_no AND a.column_name < b.column_name
GROUP BY a.column_name, b.column_name
