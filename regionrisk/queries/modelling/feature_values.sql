-- uses: model_input
-- One row per model row and feature.
SELECT *
FROM (
    SELECT row_number() OVER () AS row_no, kode_kemendagri, tahun, satuan, nama_clean, jumlah_banjir AS floods,
        COLUMNS(* EXCLUDE (kode_kemendagri, nama_clean, tahun, lat, lon, satuan))::DOUBLE
    FROM model_input
)
UNPIVOT INCLUDE NULLS (x FOR feature IN (* EXCLUDE (row_no, kode_kemendagri, tahun, satuan, nama_clean, floods)))
