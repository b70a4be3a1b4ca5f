-- uses: document_gold, company_exposure, related_filings
SELECT *,
    (SELECT count(DISTINCT company_id) FROM company_exposure e
        WHERE e.document_number = d.document_number) AS affected_company_count,
    (SELECT count(*) FROM related_filings f
        WHERE f.document_number = d.document_number) AS related_filing_count,
    (SELECT list_aggregate(list_sort(list(DISTINCT primary_ticker))[:10], 'string_agg', ',')
        FROM company_exposure e WHERE e.document_number = d.document_number) AS top_affected_tickers
FROM document_gold d
