-- uses: silver_documents
SELECT publication_date, regulation_type, primary_topic, agency_name,
    count(*) AS regulation_count,
    string_agg(entry, chr(10) ORDER BY entry) AS regulations
FROM (
    SELECT *, concat(document_number, chr(9), title, chr(9), summary, chr(9), pdf_url) AS entry
    FROM silver_documents
)
GROUP BY ALL
