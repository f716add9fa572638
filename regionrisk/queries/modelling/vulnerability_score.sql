-- uses: feature_z_scores
SELECT kode_kemendagri, tahun, satuan, nama_clean, avg(z * direction) AS skor_kerentanan
FROM feature_z_scores
GROUP BY row_no, kode_kemendagri, tahun, satuan, nama_clean
