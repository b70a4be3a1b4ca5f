-- uses: company_exposure, changed_exposure
SELECT document_number, company_id, primary_ticker, sec_industry_group,
    count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'after') AS rows_after
FROM (
    SELECT document_number, company_id, primary_ticker, sec_industry_group, 'before' AS side
    FROM company_exposure
    UNION ALL
    SELECT document_number, company_id, new_ticker, sec_industry_group, 'after'
    FROM changed_exposure
)
GROUP BY ALL
HAVING rows_before <> rows_after
