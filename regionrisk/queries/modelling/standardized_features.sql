-- uses: feature_z_scores
SELECT * EXCLUDE (row_no)
FROM (SELECT row_no, kode_kemendagri, tahun, satuan, feature, z FROM feature_z_scores)
PIVOT (max(z) FOR feature IN (
    'jumlah_banjir', 'jumlah_kejadian_bnpb', 'rasio_banjir_per_hujan', 'total_hujan_tahunan_mm', 'rainy_days',
    'total_hari_hujan_ekstrem', 'max_hujan_harian_mm', 'rain_intensity_mm_per_hour_avg', 'avg_kelembaban_tanah',
    'et0_fao_evapotranspiration_mm_avg', 'jumlah_sampah_ton_per_tahun'
))
