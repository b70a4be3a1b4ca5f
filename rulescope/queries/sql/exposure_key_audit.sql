-- uses: company_exposure
SELECT document_number, company_id,
    count(*) AS row_count, count(DISTINCT sec_industry_group) AS group_count
FROM company_exposure
GROUP BY ALL
HAVING row_count > 1
