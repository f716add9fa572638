-- The weather documents with the reason to reject them, null for a usable one.
SELECT *,
    CASE
        WHEN metadata_wilayah.kode_kemendagri IS NULL THEN 'missing region code'
        WHEN daily.time IS NULL THEN 'missing daily times'
        WHEN list_unique([
            len(daily.time), len(daily.precipitation_sum), len(daily.rain_sum), len(daily.precipitation_hours),
            len(daily.wind_gusts_10m_max), len(daily.et0_fao_evapotranspiration)
        ]) > 1 THEN 'daily lists differ in length'
        WHEN len(hourly.time) <> len(hourly.soil_moisture_0_to_7cm) THEN 'hourly lists differ in length'
    END AS reason
FROM weather_docs
