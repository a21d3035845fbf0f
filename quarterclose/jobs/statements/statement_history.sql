-- uses: attributed_lines, statement_accounts
WITH results AS (
    SELECT entity_id, period, period[3:6]::INT AS year, period[1]::INT AS quarter,
        sum(if(block = 'underwriting' AND sign = 1, movement, 0)) AS premiums,
        sum(if(block = 'underwriting' AND sign = -1, movement, 0)) AS claims,
        sum(if(block NOT IN ('financial_equity', 'taxes'), sign * movement, 0)) AS operating_result,
        sum(sign * movement) AS net_result
    FROM attributed_lines JOIN statement_accounts USING (account)
    GROUP BY entity_id, period
)
SELECT *, sum(premiums) OVER so_far AS ytd_premiums, sum(net_result) OVER so_far AS ytd_net_result
FROM results
WINDOW so_far AS (PARTITION BY entity_id, year ORDER BY quarter)
