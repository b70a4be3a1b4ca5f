-- uses: gold_enriched
SELECT * FROM gold_enriched WHERE document_number IN (SELECT doc_number FROM user_questions)
