-- uses: banded_z_scores
WITH centres AS (
    SELECT band, feature, avg(z) AS centre, count(*) AS size FROM banded_z_scores GROUP BY ALL
), bands AS (
    SELECT band, count(*) AS size, sum(squared) AS squares, avg(sqrt(squared)) AS radius
    FROM (
        SELECT row_no, band, sum((z - centre) ^ 2) AS squared
        FROM banded_z_scores JOIN centres USING (band, feature) GROUP BY ALL
    )
    GROUP BY band
), gaps AS (
    SELECT a.band, b.band AS other, sqrt(sum((a.centre - b.centre) ^ 2)) AS gap
    FROM centres a JOIN centres b USING (feature) WHERE a.band <> b.band GROUP BY ALL
), worst AS (
    SELECT max(if(gap = 0, 0, (a.radius + b.radius) / gap)) AS overlap
    FROM gaps JOIN bands a USING (band) JOIN bands b ON b.band = other GROUP BY a.band
), totals AS (
    SELECT sum(size)::BIGINT AS n, count(*)::INT AS k, sum(squares) AS w,
        (SELECT sum(size * centre ^ 2) FROM centres) AS b
    FROM bands
)
SELECT n AS row_count, k AS group_count, w AS wcss,
    CASE WHEN k BETWEEN 2 AND n - 1 THEN if(w = 0, 1, (b / (k - 1)) / (w / (n - k))) END AS calinski_harabasz,
    CASE WHEN k BETWEEN 2 AND n - 1 THEN (SELECT avg(overlap) FROM worst) END AS davies_bouldin
FROM totals
