-- uses: feature_panel
SELECT tahun, coalesce(sum(jumlah_banjir), 0)::BIGINT AS total_banjir, sum(total_terdampak)::BIGINT AS total_terdampak,
    coalesce(sum(pengungsi), 0)::BIGINT AS total_pengungsi
FROM feature_panel
GROUP BY tahun
