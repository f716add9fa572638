-- uses: master_panel
SELECT kode_kemendagri, nama_clean, nama_singkat, tipe, latitude AS lat, longitude AS lon, bps_kode, tahun,
    jumlah_banjir, precipitation_sum_mm AS total_hujan_tahunan_mm, rain_sum_mm, precipitation_hours_total,
    rainy_days, heavy_rain_days_50mm AS total_hari_hujan_ekstrem, max_daily_precipitation_mm AS max_hujan_harian_mm,
    wind_gusts_10m_max_kmh, et0_fao_evapotranspiration_mm_avg, soil_moisture_0_to_7cm_avg AS avg_kelembaban_tanah,
    rain_intensity_mm_per_hour_avg, jumlah_kejadian_bnpb, meninggal AS korban_meninggal, hilang AS korban_hilang,
    luka_sakit AS korban_luka, menderita_mengungsi AS pengungsi, rumah_rusak_berat AS rusak_berat,
    rumah_rusak_sedang AS rusak_sedang, rumah_rusak_ringan AS rusak_ringan, rumah_terendam, satuan_pendidikan_rusak,
    rumah_ibadat_rusak, fasilitas_pelayanan_kesehatan_rusak, kantor_rusak, jembatan_rusak, satuan,
    jumlah_sampah_tahunan IS NULL AS is_sampah_missing,
    CASE WHEN precipitation_sum_mm > 0 THEN jumlah_banjir / precipitation_sum_mm END AS rasio_banjir_per_hujan,
    CASE
        WHEN round(precipitation_sum_mm, 6) < 1500 THEN 'Rendah (<1500mm)'
        WHEN round(precipitation_sum_mm, 6) < 2500 THEN 'Sedang (1500-2500mm)'
        WHEN round(precipitation_sum_mm, 6) < 4000 THEN 'Tinggi (2500-4000mm)'
        WHEN precipitation_sum_mm IS NOT NULL THEN 'Sangat Tinggi (>4000mm)'
    END AS kategori_hujan,
    CASE WHEN jumlah_banjir IS NOT NULL
        THEN dense_rank() OVER (PARTITION BY kode_kemendagri ORDER BY jumlah_banjir DESC NULLS LAST)
    END::INT AS rank_banjir_di_wilayah,
    coalesce(list_sum([meninggal, hilang, luka_sakit, menderita_mengungsi]), 0)::BIGINT AS total_terdampak,
    jumlah_sampah_tahunan,
    jumlah_sampah_tahunan * if(tahun BETWEEN 2015 AND 2017, 1, 365) AS jumlah_sampah_ton_per_tahun,
    if(jumlah_banjir > 0, 1, 0) AS is_banjir,
    CASE
        WHEN jumlah_banjir IS NULL THEN 'Data Null'
        WHEN jumlah_banjir = 0 THEN '1 - Tidak Ada Banjir'
        WHEN jumlah_banjir <= 3 THEN '2 - Frekuensi Rendah (1-3x)'
        WHEN jumlah_banjir <= 10 THEN '3 - Frekuensi Sedang (4-10x)'
        ELSE '4 - Frekuensi Tinggi (>10x)'
    END AS kategori_intensitas_banjir
FROM master_panel
