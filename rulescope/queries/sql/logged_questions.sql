-- uses: tool_cues
-- The distinct questions of both logs, each with its tool.
WITH asked AS (
    SELECT DISTINCT question_id, asked_at,
        coalesce(doc_number, nullif(regexp_extract(question, '\d{4}-\d{5,}'), '')) AS doc_number,
        regexp_replace(lower(coalesce(question, '')), '\s+', ' ', 'g') AS wording
    FROM (
        FROM user_questions
        UNION ALL FROM analyst_questions ANTI JOIN user_questions USING (question_id)
    )
)
SELECT question_id, asked_at, doc_number, wording,
    coalesce(
        arg_min(tool, priority),
        CASE WHEN doc_number IS NULL THEN 'search_regulations' ELSE 'get_full_regulation_text' END
    ) AS tool
FROM asked
LEFT JOIN tool_cues ON regexp_matches(wording, '(^|[^a-z0-9])(' || cues || ')([^a-z0-9]|$)')
GROUP BY question_id, asked_at, doc_number, wording
