-- uses: landed_payloads, bronze_documents, silver_documents, gold_counts
WITH layers (layer, row_count, document_count) AS (
    SELECT 'raw', count(*), coalesce(sum(len(elements)), 0)::BIGINT FROM landed_payloads
    UNION ALL SELECT 'bronze', count(*), count(*) FROM bronze_documents
    UNION ALL SELECT 'silver', count(*), count(*) FROM silver_documents
    UNION ALL SELECT 'gold', count(*), coalesce(sum(regulation_count), 0)::BIGINT FROM gold_counts
)
SELECT *, document_count = (SELECT document_count FROM layers WHERE layer = 'raw') AS matches_raw
FROM layers
