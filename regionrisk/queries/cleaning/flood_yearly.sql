-- uses: typed_codes
SELECT kode_kemendagri, nama_clean, tipe, tahun, coalesce(sum(jumlah_banjir), 0)::BIGINT AS jumlah_banjir
FROM flood_counts
JOIN typed_codes ON spelling = kode_kabupaten_kota
LEFT JOIN region_master USING (kode_kemendagri)
WHERE tahun IS NOT NULL
GROUP BY ALL
