-- A first filing has no time, so any refiling of its quarter outranks it.
-- uses: typed_lines
SELECT origin, coalesce(entry_id, line_id) AS source_id, filing_id, entity_id, period, account,
    opening, closing, movement
FROM typed_lines
WHERE entity_id IS NOT NULL AND period IS NOT NULL
QUALIFY rank() OVER (PARTITION BY entity_id, period ORDER BY filed_at DESC NULLS LAST, filing_id DESC) = 1
