SELECT tahun, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after, sum(copies - 1)::BIGINT AS duplicates_removed
FROM (SELECT *, count(*) AS copies FROM disaster_reports GROUP BY ALL)
GROUP BY tahun
