-- uses: document_gold, industry_reference
SELECT document_number, sec_industry_group, regulatory_category, company_count
FROM document_gold JOIN industry_reference USING (regulatory_category)
