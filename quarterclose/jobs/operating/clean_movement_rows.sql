-- uses: plain_numbers, white_space
WITH labelled AS (
    SELECT *, upper(trim(trimestre, (FROM white_space))) AS period FROM movement_rows
)
SELECT row_id, workbook,
    trim(registro_operadora, (FROM white_space)) AS entity_id,
    nullif(trim(nome_fantasia, (FROM white_space)), '') AS trade_name,
    nullif(trim(modalidade, (FROM white_space)), '') AS modality,
    period,
    CASE WHEN regexp_full_match(period, '[1-4]T\d{4}') THEN period[3:]::INT
        WHEN regexp_full_match(period, '[1-4]T[0-7]\d') THEN 2000 + period[3:]::INT
        WHEN regexp_full_match(period, '[1-4]T[89]\d') THEN 1900 + period[3:]::INT
        ELSE 9999 END AS year,
    CASE WHEN regexp_full_match(period, '[1-4]T(\d\d){1,2}') THEN period[1]::INT ELSE 9 END AS quarter,
    code.whole AS account,
    coalesce(amount.plain_amount, 0) AS movement
FROM labelled
LEFT JOIN plain_numbers AS code ON code.text = cd_conta_contabil
LEFT JOIN plain_numbers AS amount ON amount.text = diferenca
