-- Every usable spelling of a region code in the open-data exports, with the code that it means.
SELECT spelling, printf('%04d', split_part(trim(spelling, ' '), '.', 1)::BIGINT) AS kode_kemendagri
FROM (
    SELECT kode_kabupaten_kota AS spelling FROM flood_counts
    UNION SELECT kode_kabupaten_kota FROM waste_amounts
    UNION SELECT kode_kabupaten_kota FROM risk_index
)
WHERE regexp_full_match(trim(spelling, ' '), '[0-9]{1,15}(\.[0-9]+)?')
