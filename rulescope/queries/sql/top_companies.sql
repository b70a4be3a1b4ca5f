-- uses: company_exposure
SELECT
    row_number() OVER (ORDER BY regulation_count DESC, company_name, primary_ticker)::INT
        AS position,
    *
FROM (
    SELECT company_name, primary_ticker,
        count(DISTINCT document_number) AS regulation_count,
        count(DISTINCT regulatory_category) AS category_count
    FROM company_exposure
    GROUP BY ALL
)
QUALIFY position <= 15
