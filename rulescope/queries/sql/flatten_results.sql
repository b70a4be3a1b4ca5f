-- uses: landed_payloads
SELECT _source_file, _ingested_at,
    generate_subscripts(elements, 1)::INT - 1 AS element_index,
    coalesce(unnest(elements)::VARCHAR, 'null') AS element_json
FROM landed_payloads
