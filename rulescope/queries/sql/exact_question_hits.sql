-- uses: scoped_questions, question_candidates, search_corpus, search_index, corpus_vectors
-- The hits of each discovery question if all its candidates are compared with it.
WITH candidates AS (
    SELECT question_id, subject, document_number, publication_date
    FROM scoped_questions
    JOIN question_candidates USING (question_id)
    SEMI JOIN search_corpus USING (document_number)
    WHERE tool = 'search_regulations' AND is_current
        AND regexp_matches(wording, '[\pL\pN]') AND list_contains(intents, 'help') IS NOT TRUE
),
scores AS (
    SELECT 'words' AS kind, question_id, document_number,
        sum(
            ln(1 + ((SELECT count(*) FROM search_corpus) - doc_count + 0.5) / (doc_count + 0.5))
            * 2.2 * term_count
            / (term_count
                + 1.2 * (0.25 + 0.75 * doc_length / (SELECT avg(len(tokens)) FROM search_corpus)))
        ) AS score
    FROM (SELECT question_id, document_number, unnest(subject) AS term FROM candidates)
    JOIN search_index USING (term, document_number)
    GROUP BY question_id, document_number
    UNION ALL
    SELECT 'meaning', question_id, document_number, list_cosine_similarity(asked, vector)
    FROM (
        SELECT question_id, [x::DOUBLE FOR x IN embedding IF isfinite(x)] AS asked
        FROM question_vectors
        WHERE len(embedding) = 32 AND len(asked) = 32 AND len([x FOR x IN asked IF x <> 0]) > 0
    )
    JOIN candidates USING (question_id)
    JOIN corpus_vectors USING (document_number)
    WHERE subject IS NOT NULL
    UNION ALL
    SELECT 'age', question_id, document_number, epoch(publication_date)
    FROM candidates
    WHERE subject IS NULL
),
rankings AS (
    SELECT question_id, document_number,
        row_number() OVER (
            PARTITION BY kind, question_id ORDER BY round(score, 6) DESC, document_number
        ) AS place
    FROM scores
    QUALIFY place <= 100
)
SELECT question_id,
    row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, document_number)::INT
        AS rank,
    document_number, title, ai_summary AS summary
FROM (SELECT question_id, document_number, sum(1 / (60 + place)) AS score FROM rankings GROUP BY ALL)
JOIN search_corpus USING (document_number)
QUALIFY rank <= 10
