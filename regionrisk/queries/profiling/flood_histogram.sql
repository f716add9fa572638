-- uses: flood_yearly
WITH counts AS (
    SELECT 'all' AS series, jumlah_banjir::HUGEINT AS x FROM flood_yearly
    UNION ALL SELECT 'positive', jumlah_banjir FROM flood_yearly WHERE jumlah_banjir > 0
), ranges AS (
    SELECT series, min(x) AS low, max(x) - min(x) AS span FROM counts GROUP BY ALL
), filled AS (
    SELECT series, if(span = 0, 15, least(30 * (x - low) // span, 29)) AS bin_no, count(*) AS value_count
    FROM counts JOIN ranges USING (series) GROUP BY ALL
), bins AS (
    SELECT series, unnest(range(30)) AS bin_no, low::DOUBLE - if(span = 0, 0.5, 0) AS start,
        greatest(span, 1) / 30 AS width
    FROM ranges
)
SELECT series, bin_no::INT AS bin_no, start + bin_no * width AS bin_low, start + (bin_no + 1) * width AS bin_high,
    coalesce(value_count, 0) AS value_count
FROM bins LEFT JOIN filled USING (series, bin_no)
