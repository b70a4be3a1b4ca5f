-- uses: document_gold, changed_memberships
-- The exposure once all company changes are applied.
WITH tickers AS (
    SELECT company_id, last(value ORDER BY changed_at, change_id) AS ticker, true AS is_set
    FROM company_changes
    WHERE change_type = 'set_ticker'
    GROUP BY company_id
)
SELECT document_number, publication_date, company_id, cik, sec_industry_group,
    CASE WHEN is_set THEN ticker ELSE c.primary_ticker END AS new_ticker
FROM company_index c
LEFT JOIN tickers USING (company_id)
JOIN changed_memberships USING (company_id)
JOIN document_gold USING (regulatory_category)
WHERE new_ticker IS NOT NULL
