-- uses: logged_questions, current_versions
-- The phrases taken from each question: from left to right, always the longest.
WITH RECURSIVE starts AS (
    SELECT question_id, place, substr(wording, place) AS rest
    FROM (SELECT *, unnest(range(1, length(wording) + 1)) AS place FROM logged_questions)
    WHERE NOT regexp_matches(substr(' ' || wording, place, 1), '[a-z0-9]')
),
known AS (
    SELECT 2 AS kind, slot, value, term AS phrase FROM question_terms
    UNION SELECT 3, 'agencies', lower(agency_name), lower(agency_name) FROM current_versions
),
occurring AS (
    SELECT starts.*, kind, slot, value, phrase FROM starts JOIN known ON starts_with(rest, phrase)
    UNION ALL SELECT *, 1, 'number', '', regexp_extract(rest, '^\d{4}-\d{5,}') FROM starts
    UNION ALL SELECT * EXCLUDE (phrase), 4, 'tickers', substr(phrase, 8), phrase
    FROM (SELECT *, regexp_extract(rest, '^ticker [a-z0-9]+(\.[a-z0-9]+)*') AS phrase FROM starts)
    UNION ALL SELECT *, 5, 'period', '', regexp_extract(rest, '^last year') FROM starts
    UNION ALL SELECT *, 5, 'period', '',
        regexp_extract(rest, '^((in|since|after|before) \d{4})([^-]|$)', 1)
    FROM starts
),
longest AS (
    SELECT question_id, place, place + length(phrase) AS stop, kind, slot, value, phrase
    FROM occurring
    WHERE regexp_matches(phrase, '\S')
        AND NOT regexp_matches(substr(rest, length(phrase) + 1, 1), '[a-z0-9]')
    QUALIFY row_number() OVER (PARTITION BY question_id, place ORDER BY stop DESC, kind) = 1
),
taken AS (
    SELECT question_id, 0::BIGINT AS place, 1::BIGINT AS stop FROM logged_questions
    UNION ALL
    SELECT t.question_id, min(l.place), arg_min(l.stop, l.place)
    FROM taken t JOIN longest l ON l.question_id = t.question_id AND l.place >= t.stop
    GROUP BY t.question_id
)
SELECT * FROM taken LEFT JOIN longest USING (question_id, place, stop)
