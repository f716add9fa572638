-- uses: fenced_impacts
SELECT column_name, count(x) AS value_count, q1, median(x) AS median, q3,
    min(x) FILTER (x >= fence_low) AS whisker_low, max(x) FILTER (x <= fence_high) AS whisker_high,
    count(*) FILTER (x NOT BETWEEN fence_low AND fence_high) AS outlier_count
FROM fenced_impacts
GROUP BY ALL
