-- uses: flood_api_ingest
SELECT kode_kemendagri, nama_clean, tipe, tahun, coalesce(sum(jumlah_banjir), 0)::BIGINT AS jumlah_banjir
FROM (
    SELECT *, printf('%04d', split_part(trim(kode_kabupaten_kota, ' '), '.', 1)::BIGINT) AS kode_kemendagri
    FROM flood_api_ingest
    WHERE regexp_full_match(trim(kode_kabupaten_kota, ' '), '[0-9]{1,15}(\.[0-9]+)?') AND tahun IS NOT NULL
)
LEFT JOIN region_master USING (kode_kemendagri)
GROUP BY ALL
