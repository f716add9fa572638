-- uses: panel_numbers
-- The values of the main impact measures, each with its measure's quartiles and fences.
SELECT *, quantile_cont(x, 0.25) OVER same AS q1, quantile_cont(x, 0.75) OVER same AS q3,
    q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
FROM panel_numbers
WHERE column_name IN ('total_terdampak', 'pengungsi', 'rumah_terendam')
WINDOW same AS (PARTITION BY column_name)
