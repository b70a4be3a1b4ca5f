-- uses: document_versions, abstract_topics
SELECT v.* EXCLUDE (agencies_json), primary_topic
FROM document_versions v JOIN abstract_topics ON subject = coalesce(abstract, 'general')
