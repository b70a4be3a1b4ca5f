SELECT company_id, value AS sec_industry_group
FROM company_characteristics
WHERE relationship_type = 'sec_industry_group'
