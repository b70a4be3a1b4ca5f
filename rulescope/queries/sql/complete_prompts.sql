-- uses: summary_prompts
SELECT document_number, _ingested_at, sha256(prompt) AS reply FROM summary_prompts
