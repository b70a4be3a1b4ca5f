-- uses: gold_enriched
SELECT document_number, affected_company_count FROM gold_enriched
