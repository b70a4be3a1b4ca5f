-- uses: documents_by_setting
SELECT category_filter, type_filter, min_companies, document_type,
    count(*) AS regulation_count,
    row_number() OVER (
        PARTITION BY category_filter, type_filter, min_companies
        ORDER BY regulation_count DESC, document_type
    )::INT AS position
FROM documents_by_setting
WHERE document_type IS NOT NULL
GROUP BY category_filter, type_filter, min_companies, document_type
