-- uses: vector_scores
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, document_number)::INT
        AS rank,
    document_number, score
FROM vector_scores
QUALIFY rank <= 10
