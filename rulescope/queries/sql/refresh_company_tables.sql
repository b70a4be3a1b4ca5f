-- uses: document_gold, changed_exposure, relatable_reports
SELECT document_number, regulatory_category,
    (SELECT count(DISTINCT company_id) FROM changed_exposure e
        WHERE e.document_number = d.document_number) AS affected_company_count,
    (SELECT count(*) FROM changed_exposure e JOIN relatable_reports ON e.cik = filer
        WHERE e.document_number = d.document_number
            AND filed_date BETWEEN e.publication_date - INTERVAL 3 MONTH
                AND e.publication_date + INTERVAL 3 MONTH) AS related_filing_count,
    (SELECT list_aggregate(list_sort(list(DISTINCT new_ticker))[:10], 'string_agg', ',')
        FROM changed_exposure e WHERE e.document_number = d.document_number) AS top_affected_tickers
FROM document_gold d
