-- uses: feature_values
SELECT feature, count(*) - count(x) AS null_count, max(middle) AS median, avg(filled) AS mean,
    if(min(filled) = max(filled), 0, stddev_pop(filled)) AS std
FROM (SELECT *, median(x) OVER (PARTITION BY feature) AS middle, coalesce(x, middle) AS filled FROM feature_values)
GROUP BY feature
