-- uses: scoped_questions
SELECT question_id, tool, doc_number,
    array_to_string(topics, '|') AS topics,
    array_to_string(agencies, '|') AS agencies,
    array_to_string(types, '|') AS types,
    array_to_string(forms, '|') AS forms,
    array_to_string(tickers, '|') AS tickers,
    array_to_string(intents, '|') AS intents,
    year_from, year_to,
    array_to_string(subject, '|') AS subject
FROM scoped_questions
