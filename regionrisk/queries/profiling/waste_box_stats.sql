-- uses: waste_yearly
WITH fenced AS (
    SELECT tahun, jumlah_sampah_tahunan AS x,
        quantile_cont(x, 0.25) OVER same AS q1, quantile_cont(x, 0.75) OVER same AS q3,
        x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
    FROM waste_yearly
    WINDOW same AS (PARTITION BY tahun)
)
SELECT tahun, if(tahun BETWEEN 2015 AND 2017, 'ton/tahun (2015-2017)', 'ton/hari (lainnya)') AS kelompok_satuan,
    count(*) AS value_count, q1, median(x) AS median, q3, min(x) FILTER (is_inside) AS whisker_low,
    max(x) FILTER (is_inside) AS whisker_high, count(*) FILTER (NOT is_inside) AS outlier_count
FROM fenced
GROUP BY ALL
