SELECT '2026-SAMPLE-' || i AS document_number,
    'Sample Regulation ' || i AS title,
    'A generated document that checks the way from landing to bronze.' AS abstract,
    ['Rule', 'Proposed Rule', 'Notice'][i % 3 + 1] AS regulation_type,
    (SELECT max(_ingested_at)::DATE FROM raw_regulations) - i::INT AS publication_date,
    'Sample Agency' AS agency_name,
    'https://example.org/documents/sample' AS html_url,
    NULL::VARCHAR AS pdf_url
FROM range(10) samples (i)
