-- uses: panel_numbers
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM panel_numbers
GROUP BY ALL
