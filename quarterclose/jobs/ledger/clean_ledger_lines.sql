-- uses: typed_lines
SELECT line_id, entity_id, period, account, opening, closing, movement FROM typed_lines WHERE origin = 'ledger'
