-- uses: gold_counts
WITH totals AS (
    SELECT grain, date_trunc(grain, publication_date)::DATE AS period_start, dimension,
        CASE dimension WHEN 'topic' THEN primary_topic ELSE agency_name END AS dimension_value,
        sum(regulation_count)::BIGINT AS total_regulations,
        count(DISTINCT agency_name) AS unique_agencies
    FROM (
        SELECT *, unnest(['topic', 'agency']) AS dimension
        FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM gold_counts)
    )
    WHERE publication_date IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, coalesce(p.total_regulations, 0) AS previous_total
FROM totals t
LEFT JOIN totals p
    ON p.grain = t.grain AND p.dimension = t.dimension
    AND p.dimension_value IS NOT DISTINCT FROM t.dimension_value
    AND p.period_start = date_trunc(t.grain, t.period_start - 1)
