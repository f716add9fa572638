-- uses: feature_panel
-- One row per panel row and number column.
SELECT *
FROM (
    SELECT row_number() OVER () AS row_no, kode_kemendagri, tahun AS row_year, satuan, nama_clean,
        COLUMNS(* EXCLUDE (
            kode_kemendagri, nama_clean, nama_singkat, tipe, bps_kode, satuan, is_sampah_missing, kategori_hujan,
            kategori_intensitas_banjir
        ))::DOUBLE
    FROM feature_panel
)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (* EXCLUDE (row_no, kode_kemendagri, row_year, satuan, nama_clean)))
