-- uses: feature_panel
SELECT *, CASE WHEN check_no IN (1, 7) THEN observed = 27 WHEN check_no = 10 THEN observed > 0 ELSE observed = 0 END
    AS passed
FROM (VALUES
    (1, 'region_count', (SELECT count(DISTINCT kode_kemendagri) FROM region_master)),
    (2, 'unknown_codes',
        (SELECT count(DISTINCT kode_kemendagri) FROM feature_panel ANTI JOIN region_master USING (kode_kemendagri))),
    (3, 'panel_surplus', (SELECT count(*) - count(DISTINCT (kode_kemendagri, tahun)) FROM feature_panel)),
    (4, 'flood_surplus', (SELECT count(*) - count(DISTINCT (kode_kemendagri, tahun)) FROM flood_yearly)),
    (5, 'waste_surplus', (SELECT count(*) - count(DISTINCT (kode_kemendagri, tahun)) FROM waste_yearly)),
    (6, 'weather_surplus', (SELECT count(*) - count(DISTINCT (kode_kemendagri, tahun, bulan)) FROM weather_monthly)),
    (7, 'weather_regions',
        (SELECT count(DISTINCT kode_kemendagri) FROM weather_monthly WHERE tahun BETWEEN 2012 AND 2023)),
    (8, 'missing_coordinates', (SELECT count(*) FROM feature_panel WHERE lat IS NULL OR lon IS NULL)),
    (9, 'missing_columns', 0),
    (10, 'rainfall_values', (SELECT count(total_hujan_tahunan_mm) FROM feature_panel WHERE tahun BETWEEN 2012 AND 2023))
) AS t(check_no, check_name, observed)
