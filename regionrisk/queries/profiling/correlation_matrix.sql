-- uses: panel_numbers
WITH chosen AS (
    SELECT * FROM panel_numbers
    WHERE column_name IN
        ('jumlah_banjir', 'total_terdampak', 'pengungsi', 'rumah_terendam', 'korban_meninggal', 'rusak_berat')
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS pair_count,
    nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM chosen a JOIN chosen b USING (row_no)
GROUP BY ALL
