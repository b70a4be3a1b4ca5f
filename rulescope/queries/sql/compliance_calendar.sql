-- uses: company_exposure, extract_entities
SELECT company_id, date_trunc('month', compliance_deadline)::DATE AS deadline_month, primary_ticker,
    count(DISTINCT document_number) AS regulation_count,
    min(compliance_deadline) AS first_deadline,
    first(document_number ORDER BY compliance_deadline, document_number) AS first_document_number
FROM company_exposure JOIN extract_entities USING (document_number)
WHERE compliance_deadline IS NOT NULL
GROUP BY ALL
