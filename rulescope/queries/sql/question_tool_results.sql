-- uses: route_questions, file_answers, gold_enriched
SELECT question_id, tool, doc_number, status, answer, NULL::BIGINT AS result_count
FROM route_questions JOIN file_answers USING (question_id, doc_number)
WHERE tool = 'get_full_regulation_text'
UNION ALL
SELECT question_id, tool, doc_number,
    CASE WHEN document_number IS NULL THEN 'unknown_document' ELSE 'answered' END,
    NULL,
    CASE tool WHEN 'get_industry_impact' THEN affected_company_count ELSE related_filing_count END
FROM route_questions LEFT JOIN gold_enriched ON doc_number = document_number
WHERE tool IN ('get_industry_impact', 'get_related_filings') AND doc_number IS NOT NULL
