-- uses: typed_lines
SELECT entity_id, period, account, filing_id, filed_at, count(*) AS n_lines, sum(movement) AS movement
FROM typed_lines
WHERE origin = 'refiling' AND entity_id IS NOT NULL AND period IS NOT NULL
GROUP BY entity_id, period, account, filing_id, filed_at
QUALIFY rank() OVER (PARTITION BY entity_id, period ORDER BY filed_at DESC, filing_id DESC) = 1
