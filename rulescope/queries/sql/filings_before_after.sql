-- uses: related_filings
SELECT document_number, form_type,
    count(*) FILTER (filed_date < regulation_date) AS filed_before,
    count(*) FILTER (filed_date = regulation_date) AS filed_same_day,
    count(*) FILTER (filed_date > regulation_date) AS filed_after,
    count(DISTINCT primary_ticker) FILTER (filed_date > regulation_date) AS tickers_after
FROM related_filings
GROUP BY ALL
