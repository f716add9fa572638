-- uses: feature_panel
-- One row per panel row and column.
SELECT *
FROM (SELECT row_number() OVER () AS row_no, tahun AS row_year, COLUMNS(*) IS NULL FROM feature_panel)
UNPIVOT (is_null FOR column_name IN (* EXCLUDE (row_no, row_year)))
