-- uses: weather_daily
SELECT kode_kemendagri, tanggal, d.* EXCLUDE (kode_kemendagri, tanggal, entry_no)
FROM weather_daily d JOIN weather_docs USING (doc_id)
QUALIFY row_number() OVER (
    PARTITION BY kode_kemendagri, tanggal ORDER BY fetched_at DESC NULLS LAST, d.doc_id DESC, entry_no DESC
) = 1
