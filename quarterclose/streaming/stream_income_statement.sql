-- uses: statement_history, attributed_lines, statement_accounts
SELECT entity_id, period, premiums, claims, operating_result, net_result,
    count(*) AS n_lines, max(landed_at) AS last_landed_at
FROM statement_history JOIN attributed_lines USING (entity_id, period) JOIN statement_accounts USING (account)
GROUP BY ALL
