-- uses: fenced_impacts
SELECT column_name, count(x) AS value_count,
    CASE WHEN count(x) >= 3 THEN if(min(x) = max(x), 0, skewness(x)) END AS skewness
FROM fenced_impacts
GROUP BY ALL
