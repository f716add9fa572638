-- uses: weather_monthly
SELECT kode_kemendagri, tahun,
    sum(precipitation_sum_mm) AS precipitation_sum_mm,
    sum(rain_sum_mm) AS rain_sum_mm,
    sum(precipitation_hours_total) AS precipitation_hours_total,
    sum(rainy_days)::BIGINT AS rainy_days,
    sum(heavy_rain_days_50mm)::BIGINT AS heavy_rain_days_50mm,
    max(max_daily_precipitation_mm) AS max_daily_precipitation_mm,
    max(wind_gusts_10m_max_kmh) AS wind_gusts_10m_max_kmh,
    avg(COLUMNS('_avg$'))
FROM weather_monthly
GROUP BY kode_kemendagri, tahun
