-- uses: typed_lines, statement_accounts
WITH runs AS (
    SELECT unnest([DATE '2025-06-30', DATE '2025-12-31', DATE '2026-06-30']) AS snapshot_date
), kept AS (
    SELECT *
    FROM typed_lines JOIN statement_accounts USING (account) JOIN runs ON landed_at::DATE <= snapshot_date
    WHERE origin = 'ledger' AND year(snapshot_date) - period[3:6]::INT BETWEEN 0 AND 4
    QUALIFY dense_rank() OVER (PARTITION BY snapshot_date, block ORDER BY quarter_index DESC) <= 12
)
SELECT snapshot_date, strftime(snapshot_date, '%d_%m_%Y') AS stamp, entity_id, period,
    sum(if(block = 'underwriting' AND sign = 1, movement, 0)) AS premiums,
    sum(if(block = 'underwriting' AND sign = -1, movement, 0)) AS claims,
    sum(sign * movement) AS net_result,
    snapshot_date = max(snapshot_date) OVER () AS is_latest
FROM kept
WHERE entity_id IS NOT NULL
GROUP BY snapshot_date, entity_id, period
