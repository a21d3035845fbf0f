-- Every text of the tables that is read strictly, as a whole number and as an amount with point or comma.
-- uses: white_space
WITH texts AS (
    SELECT unnest([reg_ans, vl_saldo_inicial, vl_saldo_final]) AS text FROM ledger_lines
    UNION SELECT registro_operadora FROM operator_registry
    UNION SELECT unnest([cd_conta_contabil, diferenca]) FROM movement_rows
    UNION SELECT reg_ans FROM block_rows
), numbers AS (
    SELECT text, replace(trim(text, (FROM white_space)), ',', '.') AS number, contains(text, ',') AS has_comma
    FROM texts
)
SELECT text,
    CASE WHEN NOT has_comma AND TRY_CAST(number AS DECIMAL(38, 18)) = TRY_CAST(number AS DECIMAL(20, 0))
        THEN TRY_CAST(TRY_CAST(number AS DECIMAL(20, 0)) AS BIGINT) END AS whole,
    CASE WHEN NOT has_comma THEN TRY_CAST(number AS DECIMAL(20, 2)) END AS plain_amount,
    TRY_CAST(number AS DECIMAL(20, 2)) AS strict_amount
FROM numbers
WHERE regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
