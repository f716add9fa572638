-- uses: typed_codes
SELECT kode_kemendagri, tahun,
    avg(indeks_risiko_bencana) FILTER (isfinite(indeks_risiko_bencana)) AS indeks_risiko_bencana
FROM risk_index JOIN typed_codes ON spelling = kode_kabupaten_kota
WHERE tahun IS NOT NULL
GROUP BY ALL
