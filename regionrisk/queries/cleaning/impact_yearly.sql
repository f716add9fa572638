-- uses: flood_reports
SELECT kode_kemendagri, nama_clean, tipe, tahun,
    coalesce(sum(jumlah_kejadian) FILTER (isfinite(jumlah_kejadian)), 0) AS jumlah_kejadian_bnpb,
    coalesce(sum(COLUMNS('^(meninggal|hilang|luka_sakit|menderita_mengungsi|rumah_.*|.*_rusak)$')), 0)::BIGINT AS "\1"
FROM flood_reports
LEFT JOIN region_master USING (kode_kemendagri)
GROUP BY kode_kemendagri, nama_clean, tipe, tahun
