-- uses: search_corpus, search_index
SELECT request_id, document_number,
    sum(
        ln(1 + ((SELECT count(*) FROM search_corpus) - doc_count + 0.5) / (doc_count + 0.5))
        * 2.2 * term_count
        / (term_count
            + 1.2 * (0.25 + 0.75 * doc_length / (SELECT avg(len(tokens)) FROM search_corpus)))
    ) AS score
FROM (
    SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(query_text), '[\pL\pN]+')) AS term
    FROM search_requests
)
JOIN search_index USING (term)
GROUP BY request_id, document_number
