-- uses: regulated_memberships
SELECT sec_industry_group, m.company_id, regulatory_category,
    count(*) AS membership_rows,
    CASE WHEN c.company_id IS NULL THEN 'unknown'
        WHEN primary_ticker IS NULL THEN 'unlisted' ELSE 'listed' END AS listing,
    company_name, primary_ticker
FROM regulated_memberships m LEFT JOIN company_index c ON m.company_id = c.company_id
WHERE m.company_id IS NOT NULL
GROUP BY ALL
