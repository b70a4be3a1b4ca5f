-- uses: silver_documents
SELECT publication_date, regulation_type, primary_topic, agency_name, count(*) AS regulation_count
FROM silver_documents
GROUP BY ALL
