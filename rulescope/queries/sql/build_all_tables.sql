-- uses: bronze_documents, silver_documents, gold_rollup, document_gold, search_index
-- uses: industry_reference, company_exposure, related_filings, gold_enriched
SELECT 'bronze_documents' AS table_name, count(*) AS row_count FROM bronze_documents
UNION ALL SELECT 'silver_documents', count(*) FROM silver_documents
UNION ALL SELECT 'gold_rollup', count(*) FROM gold_rollup
UNION ALL SELECT 'document_gold', count(*) FROM document_gold
UNION ALL SELECT 'search_index', count(*) FROM search_index
UNION ALL SELECT 'industry_reference', count(*) FROM industry_reference
UNION ALL SELECT 'company_exposure', count(*) FROM company_exposure
UNION ALL SELECT 'related_filings', count(*) FROM related_filings
UNION ALL SELECT 'gold_enriched', count(*) FROM gold_enriched
