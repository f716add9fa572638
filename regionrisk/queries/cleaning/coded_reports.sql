-- The disaster reports with their region code, null where the dotted code is unusable.
SELECT *,
    CASE WHEN isfinite(kode_kabupaten) AND kode_kabupaten BETWEEN 0 AND 1e12
        THEN printf('%04d', round_even(kode_kabupaten * 100, 0)::BIGINT) END AS kode_kemendagri
FROM disaster_reports
