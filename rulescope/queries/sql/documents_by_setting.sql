-- uses: gold_enriched
-- Every filter setting with each document that passes it, or with nulls if none does.
SELECT category_filter, type_filter, min_companies, document_number, regulatory_category,
    document_type, affected_company_count, related_filing_count
FROM (
    SELECT *, unnest(range(0, 2001, 50))::INT AS min_companies
    FROM (
        SELECT *, unnest((
            SELECT list_distinct(list_append(list(document_type), 'All')) FROM gold_enriched
        )) AS type_filter
        FROM (SELECT 'All' AS category_filter UNION SELECT regulatory_category FROM gold_enriched)
    )
)
LEFT JOIN gold_enriched
    ON category_filter IN ('All', regulatory_category)
    AND type_filter IN ('All', document_type)
    AND affected_company_count >= min_companies
