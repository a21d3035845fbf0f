-- Ledger lines and refiling rows side by side, as filed and as read leniently.
-- uses: white_space
WITH filed AS (
    SELECT 'ledger' AS origin, * FROM ledger_lines
    UNION ALL BY NAME
    SELECT DISTINCT 'refiling' AS origin, * FROM ledger_refilings
), read AS (
    SELECT filed.*,
        TRY_CAST(regexp_replace(regexp_replace(trim(reg_ans, (FROM white_space)), '\.0$', ''), '\D', '', 'g')
            AS BIGINT) AS entity_id,
        CASE WHEN regexp_full_match(archive_path, '\d{4}/[1-4]T\d{4}\.zip') AND archive_path[1:4] = archive_path[8:11]
            THEN archive_path[6:11] END AS period,
        coalesce(regexp_replace(cd_conta_contabil, '\D', '', 'g'), '') AS account,
        TRY_CAST(regexp_replace(translate(vl_saldo_inicial, ',.', '.'), '[^0-9.-]', '', 'g')
            AS DECIMAL(20, 2)) AS read_opening,
        TRY_CAST(regexp_replace(translate(vl_saldo_final, ',.', '.'), '[^0-9.-]', '', 'g')
            AS DECIMAL(20, 2)) AS read_closing
    FROM filed
)
SELECT *,
    period[3:6]::INT * 4 + period[1]::INT - 1 AS quarter_index,
    coalesce(read_opening, 0) AS opening,
    coalesce(read_closing, 0) AS closing,
    (coalesce(read_closing, 0) - coalesce(read_opening, 0))::DECIMAL(38, 2) AS movement
FROM read
