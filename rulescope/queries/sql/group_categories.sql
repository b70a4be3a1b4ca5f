-- The category of every value that is, or may become, an industry group.
SELECT value AS sec_industry_group, arg_min(category, priority) AS regulatory_category
FROM (SELECT value FROM company_characteristics UNION SELECT value FROM company_changes)
JOIN (VALUES
    (1, 'Financial Services', 'bank|financ|insurance|invest|credit|loan|securities'),
    (2, 'Healthcare', 'health|pharma|medical|hospital|drug|biotech'),
    (3, 'Energy', 'oil|gas|petrol|energy|electric|utility|power'),
    (4, 'Transportation', 'transport|airline|railroad|trucking|shipping|aviation'),
    (5, 'Environmental Regulation', 'waste|environmental|chemical|mining'),
    (6, 'Technology & Communications', 'software|computer|telecom|electronic|semiconductor'),
    (7, 'Trade & Commerce', 'retail|wholesale|merchant'),
    (8, 'Labor & Employment', 'employment|staffing|personnel'),
    (9, 'Agriculture', 'agricult|farm|food|livestock')
) rules (priority, category, substrings) ON regexp_matches(lower(value), substrings)
GROUP BY value
