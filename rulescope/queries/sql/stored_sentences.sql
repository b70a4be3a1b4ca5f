-- uses: stored_texts
SELECT document_number,
    generate_subscripts(sentences, 1)::INT AS sentence_number,
    trim(unnest(sentences), ' ') AS sentence
FROM (
    SELECT document_number,
        regexp_extract_all(
            trim(regexp_replace(full_text, '[ \t\n\r\f]+', ' ', 'g'), ' '), '[^.!?]+[.!?]*'
        ) AS sentences
    FROM stored_texts
)
