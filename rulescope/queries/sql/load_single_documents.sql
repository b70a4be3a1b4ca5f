-- uses: landed_payloads
SELECT origin,
    element ->> '$.document_number' AS document_number,
    element ->> '$.title' AS title,
    element ->> '$.type' AS regulation_type,
    try_cast(regexp_extract(element ->> '$.publication_date', '^\d{4}-\d\d-\d\d$') AS DATE)
        AS publication_date,
    element ->> '$.pdf_url' AS pdf_url,
    _ingested_at
FROM (
    SELECT 'page' AS origin, unnest(elements) AS element, _ingested_at FROM landed_payloads
    UNION ALL
    SELECT 'bare', payload, _ingested_at FROM landed_payloads
    WHERE elements IS NULL AND (payload ->> '$.document_number') IS NOT NULL
)
WHERE json_type(element) = 'OBJECT'
