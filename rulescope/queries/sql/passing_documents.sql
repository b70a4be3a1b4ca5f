-- uses: search_corpus
-- The corpus documents that pass each request's filters.
SELECT request_id, document_number
FROM search_requests r
JOIN search_corpus d
    ON (agency_name IS NULL OR agency_name = primary_agency)
    AND (regulation_type IS NULL OR regulation_type = document_type)
    AND (r.primary_topic IS NULL OR r.primary_topic = d.primary_topic)
    AND (date_from IS NULL OR date_from <= publication_date)
    AND (date_to IS NULL OR date_to >= publication_date)
