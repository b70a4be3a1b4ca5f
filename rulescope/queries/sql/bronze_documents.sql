-- uses: landed_payloads
SELECT
    element ->> '$.document_number' AS document_number,
    element ->> '$.title' AS title,
    element ->> '$.abstract' AS abstract,
    element ->> '$.type' AS regulation_type,
    try_cast(regexp_extract(element ->> '$.publication_date', '^\d{4}-\d\d-\d\d$') AS DATE)
        AS publication_date,
    nullif((element -> '$.agencies')::VARCHAR, 'null') AS agencies_json,
    element ->> '$.html_url' AS html_url,
    element ->> '$.pdf_url' AS pdf_url,
    _ingested_at
FROM (SELECT unnest(elements) AS element, _ingested_at FROM landed_payloads)
