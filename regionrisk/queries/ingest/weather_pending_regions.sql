-- uses: weather_requests
SELECT kode_kemendagri, nama_clean, file_name, if(size_bytes IS NULL, 'missing', 'empty') AS reason
FROM weather_requests LEFT JOIN landed_files USING (file_name)
WHERE coalesce(size_bytes, 0) <= 0
