-- uses: tool_cues
WITH asked AS (
    SELECT DISTINCT question_id,
        coalesce(doc_number, nullif(regexp_extract(question, '\d{4}-\d{5,}'), '')) AS doc_number,
        ' ' || regexp_replace(lower(question), '\s+', ' ', 'g') || ' ' AS folded
    FROM user_questions
)
SELECT question_id,
    coalesce(
        arg_min(tool, priority),
        CASE WHEN doc_number IS NULL THEN 'search_regulations' ELSE 'get_full_regulation_text' END
    ) AS tool,
    doc_number
FROM asked
LEFT JOIN tool_cues ON regexp_matches(folded, '[^a-z0-9](' || cues || ')[^a-z0-9]')
GROUP BY question_id, doc_number
