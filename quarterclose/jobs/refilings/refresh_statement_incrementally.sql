-- uses: merge_refilings, statement_accounts
WITH results AS (
    SELECT entity_id, period, filing_id,
        sum(if(block = 'underwriting' AND sign = 1, movement, 0)) AS premiums,
        sum(if(block = 'underwriting' AND sign = -1, movement, 0)) AS claims,
        sum(if(block NOT IN ('financial_equity', 'taxes'), sign * movement, 0)) AS operating_result,
        sum(sign * movement) AS net_result
    FROM merge_refilings JOIN statement_accounts USING (account)
    GROUP BY ALL
)
SELECT *, sum(net_result) OVER (PARTITION BY entity_id, period[3:6] ORDER BY period) AS ytd_net_result FROM results
