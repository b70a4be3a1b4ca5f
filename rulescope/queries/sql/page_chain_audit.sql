-- uses: landed_payloads
WITH RECURSIVE links AS (
    SELECT _source_file AS page,
        CASE WHEN json_type(payload, '$.next_page_url') = 'VARCHAR'
            THEN payload ->> '$.next_page_url' END AS link
    FROM landed_payloads
    WHERE _source_file IS NOT NULL AND elements IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY _ingested_at DESC, link DESC) = 1
),
walks AS (
    SELECT [page] AS visited, link FROM links
    WHERE page NOT IN (SELECT link FROM links WHERE link IS NOT NULL)
    UNION ALL
    SELECT list_append(visited, page), links.link
    FROM walks JOIN links ON walks.link = page
    WHERE NOT list_contains(visited, page)
)
SELECT visited[1] AS first_page,
    CASE WHEN link IS NULL THEN 'complete'
        WHEN list_contains(visited, link) THEN 'loop' ELSE 'broken' END AS status,
    len(visited) AS page_count,
    visited[-1] AS last_page,
    CASE WHEN status = 'broken' THEN link END AS resume_url
FROM walks
QUALIFY page_count = max(page_count) OVER (PARTITION BY first_page)
