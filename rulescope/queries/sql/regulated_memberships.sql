-- uses: group_categories
SELECT regulatory_category, sec_industry_group, company_id
FROM company_characteristics JOIN group_categories ON value = sec_industry_group
WHERE relationship_type = 'sec_industry_group'
