-- uses: search_regulations, company_exposure, related_filings
SELECT request_id, primary_ticker, regulation_count, best_rank,
    coalesce(filings, 0) AS filing_count
FROM (
    SELECT request_id, primary_ticker,
        count(DISTINCT document_number) AS regulation_count, min(rank) AS best_rank
    FROM search_regulations JOIN company_exposure USING (document_number)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT request_id, primary_ticker, count(*) AS filings
    FROM search_regulations JOIN related_filings USING (document_number)
    GROUP BY ALL
) USING (request_id, primary_ticker)
