-- uses: company_exposure
SELECT document_number,
    row_number() OVER (
        PARTITION BY document_number ORDER BY company_name, primary_ticker, sec_industry_group
    )::INT AS position,
    company_name, primary_ticker, sec_industry_group
FROM company_exposure
QUALIFY position <= 100
