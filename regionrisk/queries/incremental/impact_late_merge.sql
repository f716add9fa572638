-- uses: impact_yearly
SELECT *
FROM impact_yearly
JOIN (
    SELECT kode_kemendagri, tahun,
        CASE count(*) FILTER (reported_at >= TIMESTAMP '2024-01-01')
            WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated'
        END AS merge_action
    FROM flood_reports GROUP BY kode_kemendagri, tahun
) USING (kode_kemendagri, tahun)
