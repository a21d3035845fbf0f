-- uses: clean_movement_rows, consistency_audit
SELECT row_id, workbook, entity_id, trimestre, nome_fantasia, modalidade,
    bool_or(field = 'trade_name') AS name_conflict, bool_or(field = 'modality') AS modality_conflict
FROM movement_rows JOIN clean_movement_rows USING (row_id, workbook) JOIN consistency_audit USING (workbook, entity_id)
GROUP BY ALL
