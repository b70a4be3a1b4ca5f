-- uses: document_gold, agreed_labels
SELECT label, primary_topic,
    count(*) AS document_count,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS share_of_label,
    count(*) / sum(count(*)) OVER (PARTITION BY primary_topic) AS share_of_topic
FROM document_gold JOIN agreed_labels USING (document_number)
GROUP BY label, primary_topic
