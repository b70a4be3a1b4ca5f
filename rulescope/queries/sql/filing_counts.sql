-- uses: gold_enriched
SELECT document_number, related_filing_count FROM gold_enriched
