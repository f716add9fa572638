-- uses: typed_codes, coded_reports
WITH exports AS (
    SELECT 'flood_counts' AS source_table, kode_kabupaten_kota AS spelling FROM flood_counts
    UNION ALL SELECT 'waste_amounts', kode_kabupaten_kota FROM waste_amounts
    UNION ALL SELECT 'risk_index', kode_kabupaten_kota FROM risk_index
), codes AS (
    SELECT source_table, kode_kemendagri, count(*) AS row_count, count(DISTINCT spelling) AS spelling_count
    FROM exports LEFT JOIN typed_codes USING (spelling)
    GROUP BY ALL
    UNION ALL
    SELECT 'disaster_reports', kode_kemendagri, count(*),
        count(DISTINCT kode_kabupaten) FILTER (NOT isnan(kode_kabupaten))
    FROM coded_reports
    GROUP BY kode_kemendagri
)
SELECT *, coalesce(kode_kemendagri IN (SELECT kode_kemendagri FROM region_master), false) AS is_known FROM codes
