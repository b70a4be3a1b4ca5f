-- uses: gold_counts
SELECT
    coalesce(nullif(concat_ws(',',
        CASE WHEN grouping(publication_date) = 0 THEN 'publication_date' END,
        CASE WHEN grouping(regulation_type) = 0 THEN 'regulation_type' END,
        CASE WHEN grouping(agency_name) = 0 THEN 'agency_name' END,
        CASE WHEN grouping(primary_topic) = 0 THEN 'primary_topic' END
    ), ''), 'total') AS breakdown,
    publication_date, regulation_type, agency_name, primary_topic,
    coalesce(sum(regulation_count), 0)::BIGINT AS total_regulations,
    count(DISTINCT agency_name) AS unique_agencies
FROM gold_counts
GROUP BY CUBE (publication_date, regulation_type, agency_name, primary_topic)
