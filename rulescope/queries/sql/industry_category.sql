-- uses: industry_rows, group_categories
SELECT sec_industry_group,
    count(DISTINCT company_id) AS company_count,
    coalesce(regulatory_category, 'Other') AS regulatory_category
FROM industry_rows LEFT JOIN group_categories USING (sec_industry_group)
GROUP BY ALL
