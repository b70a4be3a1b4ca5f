SELECT *, lpad(cik, 10, '0') AS filer
FROM sec_report_index
WHERE form_type IN ('8-K', '10-K', '10-Q')
