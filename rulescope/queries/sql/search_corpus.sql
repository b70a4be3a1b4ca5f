-- uses: document_gold
SELECT *, regexp_extract_all(lower(abstract), '[\pL\pN]+') AS tokens
FROM document_gold
WHERE abstract IS NOT NULL
