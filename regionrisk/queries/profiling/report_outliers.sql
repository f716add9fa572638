-- uses: flood_reports
SELECT report_id, kode_kemendagri, tahun, column_name, observed,
    2.5 * quantile_cont(observed, 0.75) OVER same - 1.5 * quantile_cont(observed, 0.25) OVER same AS fence_high
FROM flood_reports UNPIVOT (observed FOR column_name IN (menderita_mengungsi, rumah_terendam))
WHERE observed > 0
WINDOW same AS (PARTITION BY kode_kemendagri, column_name)
QUALIFY observed > fence_high
