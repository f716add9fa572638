-- uses: master_panel
-- A sum of nothing is 0, so in the panel a source's sum is null exactly where that source has no row.
SELECT tahun, count(jumlah_banjir) AS flood_regions, count(rainy_days) AS weather_regions,
    count(meninggal) AS impact_regions, count(satuan) AS waste_regions, count(*) AS any_regions,
    count(jumlah_banjir + rainy_days + meninggal + length(satuan)) AS all_regions
FROM (SELECT DISTINCT ON (kode_kemendagri, tahun) * FROM master_panel)
GROUP BY tahun
