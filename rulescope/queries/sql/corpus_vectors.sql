-- uses: search_corpus
-- The usable vectors of corpus documents.
SELECT document_number, embedding::DOUBLE[] AS vector
FROM abstract_vectors SEMI JOIN search_corpus USING (document_number)
WHERE len(embedding) = 32
    AND len([x FOR x IN embedding IF isfinite(x)]) = 32
    AND len([x FOR x IN embedding IF x <> 0]) > 0
