-- uses: relatable_reports
SELECT * EXCLUDE (filer) FROM relatable_reports
