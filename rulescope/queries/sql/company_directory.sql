-- uses: company_exposure
SELECT row_number() OVER (ORDER BY company_name, primary_ticker)::INT AS position,
    company_name, primary_ticker,
    coalesce(primary_ticker || ' - ' || company_name, primary_ticker) AS label
FROM (SELECT DISTINCT company_name, primary_ticker FROM company_exposure)
QUALIFY position <= 1000
