-- uses: master_panel, rejection_summary
SELECT table_name, row_count, column_count,
    (SELECT coalesce(sum(r.row_count), 0) FROM rejection_summary r WHERE r.source = t.source)::BIGINT AS rejected_count
FROM (VALUES
    ('banjir_tahunan', (SELECT count(*) FROM flood_yearly), 5, 'flood_counts'),
    ('cuaca_bulanan', (SELECT count(*) FROM weather_monthly), 14, 'weather_docs'),
    ('dampak_clean', (SELECT count(*) FROM impact_yearly), 18, 'disaster_reports'),
    ('sampah_tahunan', (SELECT count(*) FROM waste_yearly), 6, 'waste_amounts'),
    ('master_merged', (SELECT count(*) FROM master_panel), 35, NULL)
) AS t(table_name, row_count, column_count, source)
