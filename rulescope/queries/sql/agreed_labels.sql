SELECT document_number, min(topic) AS label
FROM topic_labels
WHERE topic IN
    ('environment', 'finance', 'healthcare', 'transportation', 'technology', 'labor', 'other')
GROUP BY document_number
HAVING count(DISTINCT topic) = 1
