-- At run date 2026-06-30.
-- uses: typed_lines, statement_accounts
SELECT line_id, block, entity_id, period, account, movement
FROM typed_lines JOIN statement_accounts USING (account)
WHERE origin = 'ledger' AND period[3:6] BETWEEN '2022' AND '2026'
QUALIFY dense_rank() OVER (PARTITION BY block ORDER BY quarter_index DESC) <= 12 AND entity_id IS NOT NULL
