-- uses: answer_lists
SELECT source_url, page_skip, 'page_skip_' || page_skip || '.json' AS file_name, response_id, record_count
FROM answer_lists
QUALIFY row_number() OVER (PARTITION BY source_url, page_skip ORDER BY fetched_at DESC, response_id DESC) = 1
