-- uses: document_gold, regulated_memberships
SELECT document_number, title AS regulation_title, regulatory_category, publication_date,
    company_id, company_name, primary_ticker, primary_exchange_code, cik, sec_industry_group
FROM (FROM company_index WHERE primary_ticker IS NOT NULL)
JOIN regulated_memberships USING (company_id)
JOIN document_gold USING (regulatory_category)
