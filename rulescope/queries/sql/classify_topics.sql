-- uses: current_versions, abstract_topics
SELECT document_number, primary_topic, matched_terms
FROM current_versions JOIN abstract_topics ON subject = coalesce(abstract, 'general')
