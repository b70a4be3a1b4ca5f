-- uses: related_filings
SELECT primary_ticker,
    row_number() OVER (
        PARTITION BY primary_ticker
        ORDER BY filed_date DESC, document_number, form_type, filing_company
    )::INT AS position,
    document_number, regulation_title, form_type, filed_date, filing_company
FROM related_filings
QUALIFY position <= 50
