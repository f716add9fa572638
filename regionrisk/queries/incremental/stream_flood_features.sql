-- uses: feature_panel
SELECT DISTINCT kode_kemendagri, nama_clean, tipe, tahun, jumlah_banjir, rank_banjir_di_wilayah, is_banjir,
    kategori_intensitas_banjir
FROM feature_panel
WHERE jumlah_banjir IS NOT NULL
