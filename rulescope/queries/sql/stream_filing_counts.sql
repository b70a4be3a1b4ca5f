-- uses: document_gold, related_filings
SELECT document_number,
    count(filed_date) AS related_filing_count, max(filed_date) AS latest_filed_date
FROM document_gold LEFT JOIN related_filings USING (document_number)
GROUP BY document_number
