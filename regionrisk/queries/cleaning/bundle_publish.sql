-- uses: feature_panel
SELECT * FROM (VALUES
    (1, 'RAW_banjir_kejadian', (SELECT count(*) FROM flood_counts), 8),
    (2, 'RAW_cuaca_harian', (SELECT count(*) FROM weather_monthly), 14),
    (3, 'RAW_dampak_bnpb', (SELECT count(*) FROM disaster_reports), 22),
    (4, 'RAW_sampah_tahunan', (SELECT count(*) FROM waste_amounts), 8),
    (5, 'REF_master_wilayah', (SELECT count(*) FROM region_master), 7),
    (6, 'CLEAN_banjir_tahunan', (SELECT count(*) FROM flood_yearly), 5),
    (7, 'CLEAN_cuaca_bulanan', (SELECT count(*) FROM weather_monthly), 14),
    (8, 'CLEAN_dampak', (SELECT count(*) FROM impact_yearly), 18),
    (9, 'CLEAN_sampah_tahunan', (SELECT count(*) FROM waste_yearly), 6),
    (10, 'MASTER_MERGED', (SELECT count(*) FROM feature_panel), 43)
) AS t(table_no, table_name, row_count, column_count)
