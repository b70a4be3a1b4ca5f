-- uses: company_exposure
-- The exact counts that the exposure sketches estimate.
SELECT grain, date_trunc(grain, publication_date)::DATE AS period_start, sec_industry_group,
    count(DISTINCT company_id) AS company_count,
    count(DISTINCT document_number) AS regulation_count
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM company_exposure)
WHERE publication_date IS NOT NULL
GROUP BY GROUPING SETS ((grain, period_start), (grain, period_start, sec_industry_group))
