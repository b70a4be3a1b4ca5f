-- uses: company_exposure, related_filings
SELECT primary_ticker,
    count(*) AS regulation_rows,
    (SELECT count(*) FROM related_filings f WHERE f.primary_ticker = e.primary_ticker)
        AS filing_rows,
    (SELECT least(count(*), 50) FROM related_filings f WHERE f.primary_ticker = e.primary_ticker)
        AS filings_shown
FROM company_exposure e
GROUP BY primary_ticker
