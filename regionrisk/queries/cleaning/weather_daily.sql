-- uses: screened_documents
WITH entries AS (
    SELECT doc_id, (generate_subscripts(daily.time, 1) - 1)::INT AS entry_no,
        metadata_wilayah.kode_kemendagri AS kode_kemendagri, metadata_wilayah.nama_clean AS nama_clean,
        unnest(daily.time) AS day_text, unnest(daily.precipitation_sum) AS precipitation,
        unnest(daily.rain_sum) AS rain, unnest(daily.precipitation_hours) AS wet_hours,
        unnest(daily.wind_gusts_10m_max) AS gusts, unnest(daily.et0_fao_evapotranspiration) AS et0
    FROM screened_documents WHERE reason IS NULL
), readings AS (
    SELECT doc_id, unnest(hourly.time) AS stamp, unnest(hourly.soil_moisture_0_to_7cm) AS moisture
    FROM screened_documents WHERE reason IS NULL
), soil AS (
    SELECT doc_id, left(stamp, 10) AS day_text, avg(moisture) AS soil_moisture_0_to_7cm
    FROM readings
    WHERE regexp_full_match(stamp, '.{10}T([01][0-9]|2[0-3]):[0-5][0-9]') AND isfinite(moisture)
    GROUP BY ALL
)
SELECT doc_id, entry_no, kode_kemendagri, nama_clean, try_cast(day_text AS DATE) AS tanggal,
    if(isfinite(precipitation), precipitation, NULL) AS precipitation_sum,
    if(isfinite(rain), rain, NULL) AS rain_sum,
    if(isfinite(wet_hours), wet_hours, NULL) AS precipitation_hours,
    if(isfinite(gusts), gusts, NULL) AS wind_gusts_10m_max,
    if(isfinite(et0), et0, NULL) AS et0_fao_evapotranspiration,
    soil_moisture_0_to_7cm
FROM entries LEFT JOIN soil USING (doc_id, day_text)
WHERE regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(day_text AS DATE) IS NOT NULL
