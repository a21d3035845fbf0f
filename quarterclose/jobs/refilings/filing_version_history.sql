-- uses: typed_lines, statement_accounts
SELECT entity_id, period, row_number() OVER versions::INT AS version_no, filing_id,
    filed_at AS valid_from, lead(filed_at) OVER versions AS valid_to,
    count(*) AS n_lines, coalesce(sum(sign * movement), 0) AS net_result
FROM typed_lines LEFT JOIN statement_accounts USING (account)
WHERE entity_id IS NOT NULL AND period IS NOT NULL
GROUP BY entity_id, period, filed_at, filing_id
WINDOW versions AS (PARTITION BY entity_id, period ORDER BY filed_at NULLS FIRST, filing_id)
