-- uses: block_versions
WITH filled AS (
    SELECT row_id, file_id, coalesce(COLUMNS(* EXCLUDE (row_id, file_id, reg_ans, trimestre)), 0)::DECIMAL(38, 2)
    FROM block_rows
), stored AS (
    SELECT * FROM filled JOIN block_versions USING (file_id)
)
SELECT row_id, file_id, block, column_name, stored_value, expected_value
FROM stored, LATERAL (
    VALUES ('underwriting', 'resultado', resultado, contraprestacoes - eventos_liquidos),
        ('other_operating', 'aux_res_bru', aux_res_bru, c331 + c332 + c333 + c34 - c441 - c442),
        ('financial_equity', 'resultado_financeiro', resultado_financeiro, c35 - c45),
        ('financial_equity', 'resultado_patrimonial', resultado_patrimonial, c36 - c47),
        ('financial_equity', 'resultado_final', resultado_final, resultado_financeiro + resultado_patrimonial),
        ('taxes', 'impostos', impostos, c6111 + c6112 + c6119),
        ('taxes', 'participacoes', participacoes, c612),
        ('taxes', 'resultado_final', resultado_final, impostos + participacoes)
) AS equations(of_block, column_name, stored_value, expected_value)
WHERE block = of_block AND stored_value <> expected_value
