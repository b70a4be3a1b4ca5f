-- uses: current_versions, abstract_topics
SELECT document_number, title, abstract,
    regulation_type AS document_type,
    agency_name AS primary_agency,
    publication_date, primary_topic,
    CASE primary_topic
        WHEN 'environment' THEN 'Environmental Regulation'
        WHEN 'finance' THEN 'Financial Services'
        WHEN 'healthcare' THEN 'Healthcare'
        WHEN 'transportation' THEN 'Transportation'
        WHEN 'technology' THEN 'Technology & Communications'
        WHEN 'labor' THEN 'Labor & Employment'
        ELSE 'Other'
    END AS regulatory_category,
    summary AS ai_summary,
    html_url, pdf_url
FROM current_versions JOIN abstract_topics ON subject = coalesce(abstract, 'general')
