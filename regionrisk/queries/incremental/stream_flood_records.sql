-- uses: envelope_records
SELECT DISTINCT source_url, r.* EXCLUDE (response_id, record_no, list_path)
FROM flood_pages JOIN envelope_records r USING (response_id)
