-- uses: silver_documents
SELECT request_id, document_number, min(_ingested_at) AS first_ingested_at
FROM (SELECT *, regexp_extract_all(lower(abstract), '[\pL\pN]+') AS held FROM silver_documents) s
JOIN (SELECT *, regexp_extract_all(lower(query_text), '[\pL\pN]+') AS asked FROM search_requests) r
    ON len(asked) > 0 AND list_has_all(held, asked)
WHERE document_number IS NOT NULL
    AND (r.agency_name IS NULL OR r.agency_name = s.agency_name)
    AND (r.regulation_type IS NULL OR r.regulation_type = s.regulation_type)
    AND (r.primary_topic IS NULL OR r.primary_topic = s.primary_topic)
    AND (date_from IS NULL OR date_from <= publication_date)
    AND (date_to IS NULL OR date_to >= publication_date)
GROUP BY ALL
