-- uses: master_panel
SELECT kode_kemendagri, count(*) AS panel_rows, min(tahun) AS first_year, max(tahun) AS last_year
FROM master_panel ANTI JOIN region_master USING (kode_kemendagri)
GROUP BY ALL
