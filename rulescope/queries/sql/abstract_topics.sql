-- uses: bronze_documents
-- The topic of each distinct abstract; a missing abstract is read as 'general'.
WITH texts AS (SELECT DISTINCT coalesce(abstract, 'general') AS subject FROM bronze_documents),
scores AS (
    SELECT subject, topic, count(DISTINCT term) AS score,
        list_position(
            ['environment', 'finance', 'healthcare', 'transportation', 'technology', 'labor'], topic
        ) AS priority
    FROM (
        SELECT subject, unnest(regexp_extract_all(lower(subject), '[\pL\pN]+')) AS term FROM texts
    )
    JOIN topic_terms USING (term)
    GROUP BY subject, topic
    HAVING priority IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY score DESC, priority) = 1
)
SELECT subject, coalesce(topic, 'other') AS primary_topic, coalesce(score, 0)::INT AS matched_terms
FROM texts LEFT JOIN scores USING (subject)
