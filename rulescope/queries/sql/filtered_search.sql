-- uses: keyword_scores, passing_documents
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, document_number)::INT
        AS rank,
    document_number, score
FROM keyword_scores JOIN passing_documents USING (request_id, document_number)
QUALIFY rank <= 10
