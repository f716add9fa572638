-- uses: weather_daily
WITH calendar AS (
    SELECT *, DATE '2012-01-01' + unnest(range(DATE '2026-01-01' - DATE '2012-01-01'))::INT AS tanggal
    FROM region_master
), missing AS (
    SELECT *, tanggal - (row_number() OVER (PARTITION BY kode_kemendagri ORDER BY tanggal))::INT AS gap
    FROM calendar ANTI JOIN (FROM weather_daily WHERE precipitation_sum IS NOT NULL) USING (kode_kemendagri, tanggal)
)
SELECT kode_kemendagri, min(tanggal) AS start_date, max(tanggal) AS end_date, count(*)::INT AS day_count,
    if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude
FROM missing GROUP BY kode_kemendagri, gap, missing.latitude, missing.longitude
