-- uses: current_versions
SELECT document_number, industry, affected_parties, compliance_deadline FROM current_versions
