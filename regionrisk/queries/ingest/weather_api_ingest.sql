-- uses: weather_pending_regions
SELECT kode_kemendagri, file_name,
    CASE WHEN reason IS NULL THEN 'skipped' WHEN document IS NULL THEN 'failed' ELSE 'fetched' END AS outcome,
    if(reason IS NULL, 0, attempts) AS attempts,
    CASE WHEN reason IS NOT NULL AND json_type(document, '$.daily.time') = 'ARRAY'
        THEN json_array_length(document, '$.daily.time') END::INT AS day_count
FROM weather_requests LEFT JOIN weather_pending_regions USING (kode_kemendagri, file_name)
