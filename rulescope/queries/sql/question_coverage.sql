-- uses: route_questions, stored_texts
SELECT question_id, tool, doc_number,
    CASE WHEN tool = 'get_full_regulation_text' AND document_number IS NULL
        THEN 'missing_file' ELSE 'ok' END AS status,
    CASE WHEN tool IN ('get_industry_impact', 'get_related_filings')
        THEN 'missing_dataset' ELSE status END AS status_without_companies
FROM route_questions LEFT JOIN stored_texts ON doc_number = document_number
