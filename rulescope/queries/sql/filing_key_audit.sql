-- uses: related_filings
SELECT document_number, cik, filed_date,
    count(*) AS row_count, count(DISTINCT form_type) AS form_count
FROM related_filings
GROUP BY ALL
HAVING row_count > 1
