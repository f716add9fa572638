-- The valid JSON answers with status 200, each with the first list among the places where records may be.
WITH valid AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM flood_pages WHERE http_status = 200
), located AS (
    SELECT *, list_filter(
        ['$', '$.data', '$.result', '$.results', '$.items', '$.records', '$.rows'] || flatten([
            ['$.' || container || '.' || inner_key FOR inner_key IN ['content', 'rows', 'items', 'records', 'data']]
            FOR container IN ['data', 'result', 'results']
        ]),
        lambda place: json_type(document, place) = 'ARRAY'
    )[1] AS place
    FROM valid WHERE document IS NOT NULL
)
SELECT response_id, source_url, page_skip, fetched_at, replace(place, '$.', '') AS list_path,
    json_extract(document, place)::JSON[] AS records, len(records)::INT AS record_count
FROM located
