-- uses: gold_enriched
SELECT
    row_number() OVER (
        ORDER BY affected_company_count DESC, publication_date DESC, document_number
    )::INT AS position,
    document_number, title, regulatory_category, document_type, publication_date,
    affected_company_count, related_filing_count
FROM gold_enriched
QUALIFY position <= 20
