-- uses: current_versions, document_gold
WITH named AS (
    SELECT unnest(names) AS agency, len(names) AS agencies, *
    FROM (
        SELECT document_number, list_distinct(agencies_json ->> '$[*].name') AS names
        FROM current_versions
    )
    JOIN document_gold USING (document_number)
)
SELECT agency AS agency_name,
    count(*) AS document_count,
    count(*) FILTER (agency = primary_agency) AS lead_count,
    count(*) FILTER (agencies > 1) AS joint_count,
    count(*) FILTER (document_type = 'Rule') AS rule_count,
    count(*) FILTER (document_type = 'Proposed Rule') AS proposed_rule_count,
    count(*) FILTER (document_type = 'Notice') AS notice_count,
    first(primary_topic ORDER BY on_topic DESC, primary_topic) AS top_topic
FROM (SELECT *, count(*) OVER (PARTITION BY agency, primary_topic) AS on_topic FROM named)
GROUP BY agency
