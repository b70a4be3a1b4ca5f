-- uses: landed_payloads
SELECT _ingested_at::DATE AS landed_on,
    CASE WHEN payload IS NULL THEN 'unreadable'
        WHEN len(elements) > 0 THEN 'page'
        WHEN len(elements) = 0 THEN 'empty_page'
        WHEN (payload ->> '$.document_number') IS NOT NULL THEN 'bare_document'
        ELSE 'other' END AS payload_kind,
    count(*) AS payload_count,
    coalesce(sum(len(elements)), 0)::BIGINT AS document_count,
    coalesce(sum(len([e FOR e IN elements IF (e ->> '$.document_number') IS NULL])), 0)::BIGINT
        AS missing_numbers,
    coalesce(sum(len([
        e FOR e IN elements
        IF try_cast(regexp_extract(e ->> '$.publication_date', '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
    ])), 0)::BIGINT AS missing_dates
FROM landed_payloads
GROUP BY ALL
