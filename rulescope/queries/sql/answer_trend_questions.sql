-- uses: scoped_questions, question_candidates
WITH asked AS (
    SELECT question_id, unnest(list_append(intents, 'total')) AS breakdown
    FROM scoped_questions
    WHERE tool = 'analyze_trends'
)
SELECT question_id, breakdown,
    CASE breakdown
        WHEN 'month' THEN strftime(publication_date, '%Y-%m')
        WHEN 'agency' THEN agency_name
        WHEN 'topic' THEN primary_topic
        WHEN 'type' THEN regulation_type
    END AS group_value,
    count(*) FILTER (NOT is_current) AS total_regulations,
    count(DISTINCT agency_name) AS unique_agencies,
    count(*) FILTER (is_current) AS document_count
FROM asked
LEFT JOIN (FROM question_candidates WHERE holds_subject) USING (question_id)
WHERE breakdown = 'total' OR breakdown IN ('month', 'agency', 'topic', 'type') AND holds_subject
GROUP BY ALL
