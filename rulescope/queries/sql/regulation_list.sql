-- uses: gold_enriched
SELECT document_number,
    row_number() OVER (ORDER BY publication_date DESC, document_number) AS position,
    title, document_type, primary_agency, publication_date, regulatory_category,
    affected_company_count, related_filing_count, ai_summary, html_url, abstract
FROM gold_enriched
