-- uses: clean_movement_rows, consistency_audit
SELECT workbook, period, entity_id,
    first(nome_fantasia ORDER BY row_id) FILTER (nome_fantasia IS NOT NULL) AS trade_name,
    first(modalidade ORDER BY row_id) FILTER (modalidade IS NOT NULL) AS modality,
    sum(if(account IN (311, 312, 32), movement, 0)) AS earned_premiums,
    sum(if(account = 41, movement, 0)) AS acct_41,
    earned_premiums - acct_41 AS simple_operating_result,
    row_number() OVER (PARTITION BY workbook ORDER BY year, quarter, entity_id NULLS LAST, period NULLS LAST)
        AS report_position
FROM movement_rows JOIN clean_movement_rows USING (row_id, workbook)
WHERE workbook NOT IN (SELECT workbook FROM consistency_audit)
GROUP BY workbook, period, year, quarter, entity_id
