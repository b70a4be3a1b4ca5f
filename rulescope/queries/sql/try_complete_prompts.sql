-- uses: summary_prompts
SELECT document_number, _ingested_at,
    CASE WHEN length(prompt) <= 2000 THEN sha256(prompt) END AS reply,
    length(prompt) > 2000 AS failed
FROM summary_prompts
