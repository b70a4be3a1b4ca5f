-- uses: related_filings
SELECT document_number,
    row_number() OVER (
        PARTITION BY document_number
        ORDER BY filed_date DESC, filing_company, form_type, primary_ticker
    )::INT AS position,
    filing_company, form_type, filed_date, primary_ticker
FROM related_filings
QUALIFY position <= 50
