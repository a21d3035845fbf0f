-- Each distinct name and modality per workbook and operator, with the first row that states it.
-- uses: clean_movement_rows
SELECT workbook, field, entity_id, value, min(row_id) AS first_row_id
FROM (UNPIVOT clean_movement_rows ON trade_name, modality INTO NAME field VALUE value)
WHERE entity_id IS NOT NULL
GROUP BY ALL
