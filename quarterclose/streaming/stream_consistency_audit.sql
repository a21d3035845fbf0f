-- uses: consistency_audit, stated_values
SELECT workbook, field, entity_id, n_values, sample, list(first_row_id ORDER BY first_row_id)[2] AS conflict_row_id
FROM consistency_audit JOIN stated_values USING (workbook, field, entity_id)
GROUP BY ALL
