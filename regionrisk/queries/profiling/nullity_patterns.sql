-- uses: panel_cells
SELECT null_columns, null_column_count, count(*) AS row_count
FROM (
    SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_null), '') AS null_columns,
        count(*) FILTER (is_null)::INT AS null_column_count
    FROM panel_cells
    GROUP BY row_no
)
GROUP BY ALL
