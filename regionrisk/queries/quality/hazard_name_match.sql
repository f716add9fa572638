WITH names AS (
    SELECT category, count(*) AS row_count, upper(trim(category, ' ')) AS written FROM hazard_exposure GROUP BY ALL
)
SELECT category, row_count, count(r.kode_kemendagri) AS match_count,
    if(count(r.kode_kemendagri) = 1, max(r.kode_kemendagri), NULL) AS kode_kemendagri
FROM names
LEFT JOIN region_master r
    ON tipe = if(written LIKE 'KOTA %', 'KOTA', 'KAB')
    AND upper(trim(nama_singkat, ' ')) = if(written LIKE 'KOTA %', written[6:], written)
GROUP BY category, row_count
