-- uses: changed_memberships
SELECT regulatory_category, sec_industry_group, count(DISTINCT company_id) AS company_count
FROM changed_memberships
GROUP BY ALL
