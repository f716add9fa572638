-- uses: feature_z_scores
WITH both_fills AS (
    SELECT *, feature = 'jumlah_kejadian_bnpb' AS is_events,
        (coalesce(x, 0) - avg(coalesce(x, 0)) OVER same) / nullif(stddev_pop(coalesce(x, 0)) OVER same, 0) AS zero_z
    FROM feature_z_scores
    WINDOW same AS (PARTITION BY feature)
)
SELECT kode_kemendagri, tahun, satuan, bool_or(is_events AND x IS NULL) AS impact_missing,
    avg(z * direction) AS skor_median_fill, avg(if(is_events, coalesce(zero_z, 0), z) * direction) AS skor_zero_fill
FROM both_fills
GROUP BY row_no, kode_kemendagri, tahun, satuan
