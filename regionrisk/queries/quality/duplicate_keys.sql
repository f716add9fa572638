-- uses: master_panel
SELECT *, count(*) AS row_count, count(*) - 1 AS surplus
FROM (
    SELECT 'weather_monthly' AS table_name, kode_kemendagri, tahun, bulan FROM weather_monthly
    UNION ALL SELECT 'master_panel', kode_kemendagri, tahun, NULL FROM master_panel
    UNION ALL SELECT 'flood_yearly', kode_kemendagri, tahun, NULL FROM flood_yearly
    UNION ALL SELECT 'waste_yearly', kode_kemendagri, tahun, NULL FROM waste_yearly
)
GROUP BY ALL
HAVING count(*) > 1
