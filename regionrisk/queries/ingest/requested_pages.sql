-- uses: answer_lists
-- The pages that a reader asks for, going on from offset 0 while they are full, and the answer to each.
WITH RECURSIVE allowed AS (
    SELECT response_id FROM flood_pages
    QUALIFY row_number() OVER (PARTITION BY source_url, page_skip ORDER BY response_id) <= 3
), answered AS (
    SELECT DISTINCT ON (source_url, page_skip) source_url, page_skip, response_id, record_count
    FROM answer_lists JOIN allowed USING (response_id)
    ORDER BY response_id
), walk AS (
    SELECT DISTINCT source_url, 0::BIGINT AS page_skip FROM flood_pages
    UNION ALL
    SELECT source_url, page_skip + 100 FROM walk JOIN answered USING (source_url, page_skip) WHERE record_count >= 100
)
SELECT *, bool_and(record_count IS NOT NULL) OVER (PARTITION BY source_url) AS source_finished
FROM walk LEFT JOIN answered USING (source_url, page_skip)
