-- uses: flood_yearly
SELECT (row_number() OVER (ORDER BY total_banjir DESC, nama_clean))::INT AS place, *
FROM (
    SELECT nama_clean, sum(jumlah_banjir)::BIGINT AS total_banjir
    FROM flood_yearly WHERE nama_clean IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 15
