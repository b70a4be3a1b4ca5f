-- uses: company_exposure
SELECT
    CASE 0 WHEN grouping(regulatory_category) THEN 'category'
        WHEN grouping(sec_industry_group) THEN 'market'
        WHEN grouping(company_name) THEN 'company'
        WHEN grouping(regulation_title) THEN 'regulation' ELSE 'total' END AS breakdown,
    regulatory_category, primary_exchange_code, sec_industry_group, company_name, primary_ticker,
    regulation_title, publication_date,
    count(DISTINCT company_id) AS company_count,
    count(DISTINCT document_number) AS regulation_count
FROM company_exposure
GROUP BY GROUPING SETS (
    (), (regulatory_category), (primary_exchange_code, sec_industry_group),
    (company_name, primary_ticker), (regulation_title, publication_date)
)
