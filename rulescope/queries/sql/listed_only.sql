-- uses: regulated_memberships
SELECT *
FROM regulated_memberships JOIN company_index USING (company_id)
WHERE primary_ticker IS NOT NULL
