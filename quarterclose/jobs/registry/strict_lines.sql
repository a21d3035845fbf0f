-- The lines of 2023 to 2025 whose operator and balances are well-formed numbers.
-- uses: typed_lines, plain_numbers, white_space
SELECT line_id, id.whole AS entity_id, period, trim(cd_conta_contabil, (FROM white_space)) AS account,
    (closed.strict_amount - opened.strict_amount)::DECIMAL(38, 2) AS movement
FROM typed_lines
JOIN plain_numbers AS id ON id.text = reg_ans AND id.whole IS NOT NULL
JOIN plain_numbers AS opened ON opened.text = vl_saldo_inicial AND opened.strict_amount IS NOT NULL
JOIN plain_numbers AS closed ON closed.text = vl_saldo_final AND closed.strict_amount IS NOT NULL
WHERE origin = 'ledger' AND period[3:6] BETWEEN '2023' AND '2025'
