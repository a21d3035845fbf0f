-- uses: strict_lines, registry_entries
SELECT line_id, row_id AS registry_row_id, entity_id, nome_fantasia AS trade_name, modalidade AS modality,
    period, account, movement
FROM strict_lines JOIN registry_entries USING (entity_id)
WHERE account IN ('311', '3117', '3119', '41')
