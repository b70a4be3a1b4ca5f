-- uses: corpus_vectors
SELECT request_id, document_number, list_cosine_similarity(embedding::DOUBLE[], vector) AS score
FROM search_requests
JOIN corpus_vectors ON len(embedding) = len(vector)
WHERE len([x FOR x IN embedding IF isfinite(x)]) = 32 AND len([x FOR x IN embedding IF x <> 0]) > 0
