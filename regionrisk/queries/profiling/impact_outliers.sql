-- uses: fenced_impacts
SELECT kode_kemendagri, row_year AS tahun, satuan, column_name, nama_clean, x::BIGINT AS observed, fence_low, fence_high
FROM fenced_impacts
WHERE x NOT BETWEEN fence_low AND fence_high
