-- uses: company_exposure
SELECT primary_ticker,
    row_number() OVER (
        PARTITION BY primary_ticker
        ORDER BY publication_date DESC, document_number, sec_industry_group
    ) AS position,
    document_number, regulation_title, regulatory_category, publication_date, sec_industry_group
FROM company_exposure
