-- uses: typed_codes
SELECT kode_kemendagri, nama_clean, tipe, tahun, satuan,
    coalesce(sum(jumlah_sampah) FILTER (isfinite(jumlah_sampah)), 0) AS jumlah_sampah_tahunan
FROM waste_amounts
JOIN typed_codes ON spelling = kode_kabupaten_kota
LEFT JOIN region_master USING (kode_kemendagri)
WHERE tahun IS NOT NULL AND satuan IS NOT NULL
GROUP BY ALL
