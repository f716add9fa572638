-- uses: flood_yearly, weather_yearly, impact_yearly, waste_yearly
WITH region_years AS (
    SELECT kode_kemendagri, tahun FROM flood_yearly
    UNION SELECT kode_kemendagri, tahun FROM weather_yearly
    UNION SELECT kode_kemendagri, tahun FROM impact_yearly
    UNION SELECT kode_kemendagri, tahun FROM waste_yearly
)
SELECT kode_kemendagri, r.nama_clean, r.nama_singkat, r.tipe,
    if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude,
    bps_kode, tahun, jumlah_banjir,
    w.* EXCLUDE (kode_kemendagri, tahun),
    i.* EXCLUDE (kode_kemendagri, tahun, nama_clean, tipe),
    satuan, jumlah_sampah_tahunan
FROM region_years
LEFT JOIN region_master r USING (kode_kemendagri)
LEFT JOIN flood_yearly USING (kode_kemendagri, tahun)
LEFT JOIN weather_yearly w USING (kode_kemendagri, tahun)
LEFT JOIN impact_yearly i USING (kode_kemendagri, tahun)
LEFT JOIN waste_yearly USING (kode_kemendagri, tahun)
