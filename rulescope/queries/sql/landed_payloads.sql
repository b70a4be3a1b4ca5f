-- Each landing row with its parsed payload and the elements of its results array.
SELECT *,
    CASE WHEN json_type(payload, '$.results') = 'ARRAY'
        THEN json_extract(payload, '$.results[*]') END AS elements
FROM (
    SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END::JSON AS payload
    FROM raw_regulations
)
