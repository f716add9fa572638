-- uses: requested_pages
SELECT source_url, page_skip, if(response_id IS NULL, 'no usable answer', 'no record list') AS reason
FROM requested_pages
WHERE record_count IS NULL
