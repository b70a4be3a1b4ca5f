-- uses: bronze_documents
SELECT document_number, _ingested_at,
    'Summarize this regulation abstract in 2 sentences: '
        || coalesce(abstract, 'No abstract available') AS prompt
FROM bronze_documents
