SELECT r.cik, lpad(r.cik, 10, '0') AS padded_cik, form_type, filed_date, company_id, primary_ticker
FROM sec_report_index r LEFT JOIN company_index c ON c.cik = lpad(r.cik, 10, '0')
