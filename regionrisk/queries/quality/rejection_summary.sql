-- uses: typed_codes, coded_reports, screened_documents
WITH facts AS (
    SELECT 'flood_counts' AS source, kode_kemendagri, tahun, true AS has_unit
    FROM flood_counts LEFT JOIN typed_codes ON spelling = kode_kabupaten_kota
    UNION ALL
    SELECT 'waste_amounts', kode_kemendagri, tahun, satuan IS NOT NULL
    FROM waste_amounts LEFT JOIN typed_codes ON spelling = kode_kabupaten_kota
    UNION ALL
    SELECT 'disaster_reports', kode_kemendagri, tahun, true FROM coded_reports WHERE upper(jenis_bencana) = 'BANJIR'
), reasons AS (
    SELECT source, CASE
        WHEN kode_kemendagri IS NULL THEN 'unusable region code'
        WHEN tahun IS NULL THEN 'missing year'
        WHEN NOT has_unit THEN 'missing unit'
    END AS reason
    FROM facts
    UNION ALL
    SELECT 'weather_docs', reason FROM screened_documents
)
SELECT source, reason, count(*) AS row_count FROM reasons WHERE reason IS NOT NULL GROUP BY ALL
