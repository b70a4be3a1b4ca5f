-- uses: document_versions
SELECT document_number, _ingested_at, agency_name,
    coalesce(len(list_distinct(agencies_json ->> '$[*].name')), 0)::INT AS agency_count
FROM document_versions
