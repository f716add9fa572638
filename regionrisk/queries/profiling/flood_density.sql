-- uses: flood_yearly
WITH positive AS (
    SELECT jumlah_banjir AS v, min(v) OVER () AS low, max(v) OVER () - low AS span,
        stddev_samp(v) OVER () * pow(count(*) OVER (), -0.2) AS bandwidth
    FROM flood_yearly WHERE jumlah_banjir > 0
), grid AS (
    SELECT *, low + span * point_no / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM positive WHERE span > 0)
)
SELECT point_no, x, bandwidth, avg(exp(-0.5 * ((x - v) / bandwidth) ^ 2)) / (bandwidth * sqrt(2 * pi())) AS density,
    density * count(*) * span / 30 AS scaled_count
FROM grid
GROUP BY point_no, x, bandwidth, span
