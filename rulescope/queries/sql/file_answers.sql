-- uses: route_questions, stored_texts, stored_sentences
-- The answer from its file for every question that passes or names a document.
WITH asked AS (
    SELECT DISTINCT question_id, r.doc_number, q.doc_number IS NOT NULL AS was_passed,
        regexp_extract_all(lower(question), '[\pL\pN]+') AS terms
    FROM route_questions r JOIN user_questions q USING (question_id)
    WHERE r.doc_number IS NOT NULL
),
best AS (
    SELECT question_id, sentence, sentence_number,
        len(list_intersect(terms, tokens))::INT AS shared_tokens
    FROM asked
    JOIN (
        SELECT *, regexp_extract_all(lower(sentence), '[\pL\pN]+') AS tokens FROM stored_sentences
    ) ON doc_number = document_number
    WHERE shared_tokens > 0
    QUALIFY row_number() OVER (
        PARTITION BY question_id ORDER BY shared_tokens DESC, sentence_number
    ) = 1
)
SELECT question_id, doc_number,
    CASE WHEN document_number IS NULL THEN 'missing_file'
        WHEN full_text IS NULL THEN 'unreadable'
        WHEN sentence IS NULL THEN 'no_match' ELSE 'answered' END AS status,
    sentence AS answer, sentence_number, shared_tokens, was_passed
FROM asked
LEFT JOIN stored_texts ON doc_number = document_number
LEFT JOIN best USING (question_id)
