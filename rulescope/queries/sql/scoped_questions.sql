-- uses: logged_questions, question_phrases
-- Each question with the arguments of its tool, as lists.
WITH phrases AS (
    SELECT *,
        wording[stop : lead(place - 1, 1, length(wording)) OVER by_place] AS unread,
        CASE WHEN kind = 5 THEN split_part(phrase, ' ', 1) END AS relation,
        coalesce(try_cast(right(phrase, 4) AS INT), year(asked_at) - 1) AS named_year
    FROM logged_questions JOIN question_phrases USING (question_id)
    WINDOW by_place AS (PARTITION BY question_id ORDER BY place)
)
SELECT question_id, tool, doc_number, wording,
    list(DISTINCT value ORDER BY value) FILTER (slot = 'topics') AS topics,
    list(DISTINCT value ORDER BY value) FILTER (slot = 'agencies') AS agencies,
    list(DISTINCT value ORDER BY value) FILTER (slot = 'types') AS types,
    list(DISTINCT value ORDER BY value) FILTER (slot = 'forms') AS forms,
    list(DISTINCT value ORDER BY value) FILTER (slot = 'tickers') AS tickers,
    list(DISTINCT value ORDER BY value) FILTER (slot = 'intents') AS intents,
    (max(named_year + (relation = 'after')::INT) FILTER (relation <> 'before'))::INT AS year_from,
    (min(named_year - (relation = 'before')::INT) FILTER (relation IN ('in', 'last', 'before')))::INT
        AS year_to,
    nullif(list_sort(list_distinct(flatten(list(regexp_extract_all(unread, '[\pL\pN]+'))))), [])
        AS subject
FROM phrases
GROUP BY question_id, tool, doc_number, wording
