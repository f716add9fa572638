-- uses: weather_update_merge, flood_reports
SELECT kode_kemendagri,
    CASE
        WHEN precipitation_sum IS NULL THEN 'unknown' WHEN precipitation_sum >= 50 THEN 'heavy'
        WHEN precipitation_sum > 0 THEN 'rainy' ELSE 'dry'
    END AS rain_class,
    count(DISTINCT tanggal) AS day_count, count(DISTINCT tanggal) FILTER (tahun IS NOT NULL) AS flood_days,
    flood_days / day_count AS flood_day_share, count(tahun) AS report_count,
    coalesce(sum(list_sum([meninggal, hilang, luka_sakit, menderita_mengungsi])), 0)::BIGINT AS total_terdampak
FROM weather_update_merge LEFT JOIN flood_reports USING (kode_kemendagri, tanggal)
GROUP BY 1, 2
