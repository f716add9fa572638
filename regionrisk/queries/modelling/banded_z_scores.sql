-- uses: feature_z_scores
SELECT row_no, kategori_intensitas_banjir AS band, feature, z
FROM feature_z_scores
JOIN (SELECT DISTINCT jumlah_banjir, kategori_intensitas_banjir FROM feature_panel)
    ON floods IS NOT DISTINCT FROM jumlah_banjir
