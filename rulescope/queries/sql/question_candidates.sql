-- uses: scoped_questions, silver_documents, document_gold
-- The silver rows, and apart from them the current documents, that pass each question's filters.
WITH versions AS (
    SELECT false AS is_current, document_number, abstract, agency_name, regulation_type,
        primary_topic, publication_date
    FROM silver_documents
    UNION ALL
    SELECT true, document_number, abstract, primary_agency, document_type, primary_topic,
        publication_date
    FROM document_gold
)
SELECT question_id, v.* EXCLUDE (abstract, tokens),
    subject IS NULL OR list_has_all(tokens, subject) AS holds_subject
FROM scoped_questions
JOIN (SELECT *, regexp_extract_all(lower(abstract), '[\pL\pN]+') AS tokens FROM versions) v
    ON (agencies IS NULL OR list_contains(agencies, lower(agency_name)))
    AND (topics IS NULL OR list_contains(topics, primary_topic))
    AND (types IS NULL OR list_contains(types, regulation_type))
    AND (tool = 'get_related_filings'
        OR (year_from IS NULL OR year(publication_date) >= year_from)
            AND (year_to IS NULL OR year(publication_date) <= year_to))
WHERE doc_number IS NULL OR tool = 'analyze_trends'
