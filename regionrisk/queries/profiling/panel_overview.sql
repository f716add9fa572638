-- uses: feature_panel
SELECT count(*) AS row_count, 43 AS column_count, count(DISTINCT kode_kemendagri) AS region_count,
    min(tahun) AS first_year, max(tahun) AS last_year
FROM feature_panel
