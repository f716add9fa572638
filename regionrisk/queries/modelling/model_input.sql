-- uses: feature_panel
SELECT if(length(kode_kemendagri) < 4, lpad(kode_kemendagri, 4, '0'), kode_kemendagri) AS kode_kemendagri,
    nama_clean, tahun, lat, lon, satuan, jumlah_banjir, jumlah_kejadian_bnpb, rasio_banjir_per_hujan,
    total_hujan_tahunan_mm, rainy_days, total_hari_hujan_ekstrem, max_hujan_harian_mm, rain_intensity_mm_per_hour_avg,
    avg_kelembaban_tanah, et0_fao_evapotranspiration_mm_avg, jumlah_sampah_ton_per_tahun
FROM feature_panel
WHERE tahun BETWEEN 2015 AND 2023
