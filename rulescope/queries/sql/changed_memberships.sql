-- uses: group_categories
-- The regulated memberships once all company changes are applied.
WITH decided AS (
    SELECT company_id, value, last(change_type ORDER BY changed_at, change_id) AS change_type
    FROM company_changes
    WHERE change_type IN ('add_industry', 'drop_industry') AND value IS NOT NULL
    GROUP BY ALL
)
SELECT regulatory_category, sec_industry_group, company_id
FROM (
    SELECT company_id, value
    FROM company_characteristics ANTI JOIN decided USING (company_id, value)
    WHERE relationship_type = 'sec_industry_group'
    UNION ALL
    SELECT company_id, value FROM decided WHERE change_type = 'add_industry'
)
JOIN group_categories ON value = sec_industry_group
