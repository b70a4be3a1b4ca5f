-- uses: bronze_documents
-- Bronze with everything that is derived without the word list.
SELECT * EXCLUDE (spaced, deadline),
    agencies_json ->> '$[0].name' AS agency_name,
    coalesce(array_to_string(
        [trim(s, ' ') FOR s IN regexp_extract_all(
            coalesce(spaced, 'No abstract available'), '[^.!?]+[.!?]*')[:2]], ' '), '') AS summary,
    nullif(regexp_extract(lower(spaced), 'in the ([a-z]+( [a-z]+)?) sector', 1), '') AS industry,
    nullif(regexp_extract(lower(spaced), 'requirements for ([a-z]+( [a-z]+)?) in the', 1), '')
        AS affected_parties,
    try_strptime(deadline, ['%Y-%m-%d', '%B %d, %Y'])::DATE AS compliance_deadline
FROM (
    SELECT *,
        trim(regexp_replace(abstract, '[ \t\n\r\f]+', ' ', 'g'), ' ') AS spaced,
        regexp_extract(lower(spaced),
            'required by (\d{4}-\d\d-\d\d|(january|february|march|april|may|june|july|august'
            || '|september|october|november|december) \d\d?, \d{4})', 1) AS deadline
    FROM bronze_documents
)
