-- uses: waste_yearly
SELECT tahun, count(*) AS value_count, avg(jumlah_sampah_tahunan) AS mean, median(jumlah_sampah_tahunan) AS median,
    max(jumlah_sampah_tahunan) AS max_value
FROM waste_yearly
GROUP BY tahun
