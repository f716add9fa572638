-- uses: null_counts
SELECT column_name, row_year AS tahun, 100 * avg(is_null::INT) AS missing_pct
FROM panel_cells SEMI JOIN null_counts USING (column_name)
GROUP BY ALL
