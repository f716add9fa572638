-- uses: flood_api_ingest
SELECT source_url, (SELECT strftime(max(fetched_at), '%Y-%m-%dT%H:%M:%S') FROM flood_pages) AS fetched_at,
    100 AS page_limit, filled_pages AS pages, coalesce(kept, 0) AS total_records,
    received - coalesce(kept, 0) AS duplicates_removed, 'flood_counts.csv' AS output_csv,
    'raw_pages/flood_counts' AS raw_json_dir,
    if(kept > 0, [
        'id', 'kode_provinsi', 'nama_provinsi', 'kode_kabupaten_kota', 'nama_kabupaten_kota', 'jumlah_banjir',
        'satuan', 'tahun'
    ], []) AS column_names
FROM (
    SELECT source_url, count(*) FILTER (record_count > 0) AS filled_pages, sum(record_count)::BIGINT AS received
    FROM requested_pages WHERE source_finished GROUP BY ALL
)
LEFT JOIN (SELECT source_url, count(*) AS kept FROM flood_api_ingest GROUP BY ALL) USING (source_url)
