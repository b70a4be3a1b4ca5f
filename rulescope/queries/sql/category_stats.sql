-- uses: gold_enriched
SELECT regulatory_category,
    count(*) AS reg_count,
    sum(affected_company_count)::BIGINT AS total_exposure,
    row_number() OVER (ORDER BY reg_count DESC, regulatory_category)::INT AS position
FROM gold_enriched
GROUP BY regulatory_category
