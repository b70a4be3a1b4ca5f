-- uses: company_exposure, relatable_reports
SELECT document_number, regulation_title, regulatory_category, publication_date AS regulation_date,
    r.cik, r.company_name AS filing_company, form_type, filed_date, fiscal_year, fiscal_period,
    primary_ticker
FROM relatable_reports r
JOIN company_exposure e ON e.cik = filer
    AND filed_date BETWEEN publication_date - INTERVAL 3 MONTH
        AND publication_date + INTERVAL 3 MONTH
