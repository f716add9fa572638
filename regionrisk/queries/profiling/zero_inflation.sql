-- uses: feature_panel
SELECT count(*) AS row_count, count(*) FILTER (jumlah_banjir = 0) AS zero_count,
    count(*) FILTER (jumlah_banjir IS NULL) AS null_count,
    100 * zero_count / nullif(row_count, 0) AS zero_pct, 100 * null_count / nullif(row_count, 0) AS null_pct
FROM feature_panel
