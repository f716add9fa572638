-- uses: weather_requests
SELECT kode_kemendagri, file_name, nama_clean, nama_singkat, tipe,
    latitude AS latitude_request, longitude AS longitude_request,
    '2025-12-01' AS periode_start, '2025-12-31' AS periode_end,
    ['precipitation_sum', 'rain_sum', 'precipitation_hours', 'wind_gusts_10m_max', 'et0_fao_evapotranspiration']
        AS daily_variables_requested,
    ['soil_moisture_0_to_7cm'] AS hourly_variables_requested
FROM weather_requests
WHERE document IS NOT NULL
