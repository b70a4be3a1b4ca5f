-- uses: document_versions
SELECT *
FROM document_versions
WHERE document_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY document_number
    ORDER BY _ingested_at DESC, title DESC, abstract DESC, regulation_type DESC,
        publication_date DESC, agency_name DESC, html_url DESC, pdf_url DESC, agencies_json DESC
) = 1
