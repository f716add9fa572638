-- uses: impact_yearly
SELECT *, rusak_berat + rusak_sedang + rusak_ringan + terendam AS estimasi_total,
    avg(estimasi_total) OVER (ORDER BY tahun ROWS 4 PRECEDING) AS ma_estimasi_total
FROM (
    SELECT tahun, 60 * sum(rumah_rusak_berat)::BIGINT AS rusak_berat,
        30 * sum(rumah_rusak_sedang)::BIGINT AS rusak_sedang, 15 * sum(rumah_rusak_ringan)::BIGINT AS rusak_ringan,
        sum(rumah_terendam)::BIGINT AS terendam
    FROM impact_yearly GROUP BY tahun
)
