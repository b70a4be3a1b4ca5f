-- uses: search_corpus, agreed_labels
-- The documents that the learned models cover, with their label and split.
SELECT document_number, label,
    CASE WHEN label IS NULL THEN 'unlabelled'
        WHEN document_number[-1] IN ('0', '5') THEN 'test' ELSE 'train' END AS split
FROM search_corpus LEFT JOIN agreed_labels USING (document_number)
WHERE len(tokens) > 0
