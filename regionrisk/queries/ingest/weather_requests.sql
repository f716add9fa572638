-- Each region with its file name and, if it were requested, the attempts made and the document obtained.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY response_id) AS attempt
    FROM weather_responses
), tries AS (
    SELECT kode_kemendagri, attempt, http_status, CASE WHEN json_valid(body) THEN body::JSON END AS parsed
    FROM (SELECT *, unnest(range(1, 6)) AS attempt FROM region_master WHERE NOT (isnan(latitude) OR isnan(longitude)))
    LEFT JOIN numbered USING (latitude, longitude, attempt)
    WHERE http_status IS DISTINCT FROM 429 OR attempt = 5
    QUALIFY attempt = min(attempt) OVER (PARTITION BY kode_kemendagri)
)
SELECT r.*, kode_kemendagri || '_' || regexp_replace(lower(nama_singkat), '[ /]', '_', 'g') || '.json' AS file_name,
    coalesce(attempt, 0)::INT AS attempts,
    CASE WHEN http_status = 200 AND json_type(parsed) = 'OBJECT' THEN parsed END AS document
FROM region_master r LEFT JOIN tries USING (kode_kemendagri)
