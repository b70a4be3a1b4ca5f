-- uses: landed_payloads
SELECT _ingested_at, _source_file,
    sha256(raw_json) AS payload_sha256,
    CASE WHEN payload IS NULL THEN 'quarantined' ELSE 'landed' END AS status
FROM landed_payloads
