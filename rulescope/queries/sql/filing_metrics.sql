-- uses: related_filings
SELECT
    CASE 0 WHEN grouping(form_type) THEN 'form'
        WHEN grouping(filing_company) THEN 'company'
        WHEN grouping(regulation_title) THEN 'regulation' ELSE 'total' END AS breakdown,
    regulatory_category, form_type, fiscal_year, filing_company, primary_ticker,
    regulation_title, regulation_date, NULL::DATE AS filed_date,
    count(*) AS filing_count, count(DISTINCT cik) AS company_count
FROM related_filings
GROUP BY GROUPING SETS (
    (), (regulatory_category, form_type, fiscal_year),
    (filing_company, primary_ticker), (regulation_title, regulation_date)
)
UNION ALL BY NAME
SELECT 'daily_8k' AS breakdown, filed_date,
    count(*) AS filing_count, count(DISTINCT cik) AS company_count
FROM related_filings
WHERE form_type = '8-K'
GROUP BY filed_date
