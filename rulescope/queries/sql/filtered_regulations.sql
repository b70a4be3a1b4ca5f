-- uses: gold_enriched
SELECT settings.*, document_number, regulatory_category, document_type, affected_company_count
FROM (VALUES
    ('All', 'All', 50), ('Financial Services', 'Rule', 0),
    ('Healthcare', 'All', 0), ('All', 'Proposed Rule', 100)
) settings (category_filter, type_filter, min_companies)
JOIN gold_enriched
    ON category_filter IN ('All', regulatory_category)
    AND type_filter IN ('All', document_type)
    AND affected_company_count >= min_companies
