-- uses: related_filings
SELECT regulatory_category, form_type,
    count(*) AS filing_count,
    quantile_disc(filed_date - regulation_date, 0.1)::INT AS lag_p10,
    quantile_disc(filed_date - regulation_date, 0.5)::INT AS lag_p50,
    quantile_disc(filed_date - regulation_date, 0.9)::INT AS lag_p90
FROM related_filings
GROUP BY ALL
