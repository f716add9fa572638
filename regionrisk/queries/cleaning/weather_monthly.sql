-- uses: weather_daily
SELECT kode_kemendagri, nama_clean, year(tanggal)::INT AS tahun, month(tanggal)::INT AS bulan,
    coalesce(sum(precipitation_sum), 0) AS precipitation_sum_mm,
    coalesce(sum(rain_sum), 0) AS rain_sum_mm,
    coalesce(sum(precipitation_hours), 0) AS precipitation_hours_total,
    count(*) FILTER (precipitation_sum > 0) AS rainy_days,
    count(*) FILTER (precipitation_sum >= 50) AS heavy_rain_days_50mm,
    max(precipitation_sum) AS max_daily_precipitation_mm,
    max(wind_gusts_10m_max) AS wind_gusts_10m_max_kmh,
    avg(et0_fao_evapotranspiration) AS et0_fao_evapotranspiration_mm_avg,
    avg(soil_moisture_0_to_7cm) AS soil_moisture_0_to_7cm_avg,
    avg(precipitation_sum / nullif(precipitation_hours, 0)) AS rain_intensity_mm_per_hour_avg
FROM weather_daily
WHERE nama_clean IS NOT NULL
GROUP BY ALL
