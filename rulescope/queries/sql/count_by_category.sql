-- uses: documents_by_setting
SELECT category_filter, type_filter, min_companies, regulatory_category,
    count(*) AS regulation_count
FROM documents_by_setting
WHERE regulatory_category IS NOT NULL
GROUP BY ALL
