-- uses: bronze_documents, current_versions
SELECT h.*, (first_ingested_at::DATE - publication_date)::INT AS delay_days
FROM (
    SELECT document_number,
        count(*) AS landing_count,
        count(DISTINCT (title, abstract, regulation_type, publication_date, html_url, pdf_url))
            AS version_count,
        min(_ingested_at) AS first_ingested_at,
        max(_ingested_at) AS last_ingested_at
    FROM bronze_documents
    GROUP BY document_number
) h
JOIN current_versions USING (document_number)
