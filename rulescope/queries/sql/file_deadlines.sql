-- uses: stored_sentences
SELECT document_number, sentence_number,
    last_value(nullif(regexp_extract(sentence, '^§ (\d+)', 1), '') IGNORE NULLS)
        OVER (PARTITION BY document_number ORDER BY sentence_number) AS section,
    try_strptime(
        regexp_extract(lower(sentence),
            '\d{4}-\d\d-\d\d|(january|february|march|april|may|june|july|august'
            || '|september|october|november|december) \d\d?, \d{4}'),
        ['%Y-%m-%d', '%B %d, %Y']
    )::DATE AS deadline,
    sentence
FROM stored_sentences
QUALIFY deadline IS NOT NULL AND regexp_matches(lower(sentence), 'required by|deadline')
