-- uses: gold_enriched
SELECT document_number, top_affected_tickers FROM gold_enriched
