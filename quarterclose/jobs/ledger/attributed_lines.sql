-- Ledger lines that have an operator and a period.
-- uses: typed_lines
SELECT * FROM typed_lines WHERE origin = 'ledger' AND entity_id IS NOT NULL AND period IS NOT NULL
