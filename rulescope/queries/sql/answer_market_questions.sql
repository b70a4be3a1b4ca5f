-- uses: scoped_questions, question_candidates, company_exposure, related_filings
WITH concerned AS (
    SELECT question_id, tool, tickers, forms, intents, year_from, year_to,
        coalesce(doc_number, c.document_number) AS document_number
    FROM scoped_questions
    LEFT JOIN (FROM question_candidates WHERE is_current AND holds_subject) c USING (question_id)
)
SELECT question_id, primary_ticker, count(DISTINCT document_number) AS regulation_count,
    count(DISTINCT company_id) AS result_count
FROM concerned JOIN company_exposure USING (document_number)
WHERE tool = 'get_industry_impact'
    AND (tickers IS NULL OR list_contains(tickers, lower(primary_ticker)))
GROUP BY ALL
UNION ALL
SELECT question_id, primary_ticker, count(DISTINCT document_number), count(*)
FROM concerned JOIN related_filings USING (document_number)
WHERE tool = 'get_related_filings'
    AND (tickers IS NULL OR list_contains(tickers, lower(primary_ticker)))
    AND (forms IS NULL OR list_contains(forms, form_type))
    AND (year_from IS NULL OR year(filed_date) >= year_from)
    AND (year_to IS NULL OR year(filed_date) <= year_to)
    AND (filed_date > regulation_date OR list_contains(intents, 'after') IS NOT TRUE)
GROUP BY ALL
