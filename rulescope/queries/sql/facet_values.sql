-- uses: document_gold
SELECT *, row_number() OVER (PARTITION BY facet ORDER BY facet_value)::INT AS position
FROM (
    SELECT 'regulatory_category' AS facet, regulatory_category AS facet_value FROM document_gold
    UNION
    SELECT 'document_type', document_type FROM document_gold
)
WHERE facet_value IS NOT NULL
