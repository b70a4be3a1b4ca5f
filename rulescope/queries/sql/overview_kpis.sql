-- uses: documents_by_setting
SELECT category_filter, type_filter, min_companies,
    count(document_number) AS total_regulations,
    count(DISTINCT regulatory_category) AS unique_categories,
    coalesce(sum(affected_company_count), 0)::BIGINT AS total_exposure,
    coalesce(sum(related_filing_count), 0)::BIGINT AS total_filings
FROM documents_by_setting
GROUP BY ALL
