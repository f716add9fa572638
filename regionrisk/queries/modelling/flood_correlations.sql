-- uses: feature_values, yearly_risk_index
SELECT feature AS driver, count(x + floods) AS pair_count, nullif(corr(x, floods), 'NaN') AS correlation
FROM (
    SELECT feature, x, floods FROM feature_values WHERE feature <> 'jumlah_banjir'
    UNION ALL
    SELECT 'indeks_risiko_bencana', indeks_risiko_bencana, jumlah_banjir
    FROM model_input LEFT JOIN yearly_risk_index USING (kode_kemendagri, tahun)
)
GROUP BY feature
