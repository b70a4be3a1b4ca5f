-- uses: current_versions
SELECT document_number, summary FROM current_versions
