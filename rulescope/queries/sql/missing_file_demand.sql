-- uses: question_coverage, current_versions
SELECT c.doc_number,
    count(DISTINCT question_id) AS question_count,
    max(asked_at) AS last_asked_at,
    document_number IS NOT NULL AS is_known,
    pdf_url
FROM question_coverage c
JOIN user_questions USING (question_id)
LEFT JOIN current_versions ON c.doc_number = document_number
WHERE status = 'missing_file'
GROUP BY ALL
