-- uses: weather_monthly
SELECT r.kode_kemendagri, r.nama_clean,
    count(DISTINCT tahun * 100 + bulan)::INT AS months_present,
    (144 - count(DISTINCT tahun * 100 + bulan))::INT AS months_missing,
    min(tahun) AS first_year, max(tahun) AS last_year, count(tahun) > 0 AS is_covered
FROM region_master r
LEFT JOIN (SELECT * FROM weather_monthly WHERE tahun BETWEEN 2012 AND 2023) USING (kode_kemendagri)
GROUP BY ALL
