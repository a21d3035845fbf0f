-- At run date 2026-06-30.
-- uses: typed_lines, statement_accounts
WITH grid AS (
    SELECT DISTINCT block, unnest(range(2022 * 4, 2027 * 4)) AS quarter_index FROM statement_accounts
), filed AS (
    SELECT block, quarter_index, count(*) AS n_lines, count(DISTINCT entity_id) AS n_entities,
        row_number() OVER (PARTITION BY block ORDER BY quarter_index DESC)::INT AS recency
    FROM typed_lines JOIN statement_accounts USING (account) JOIN grid USING (block, quarter_index)
    WHERE origin = 'ledger'
    GROUP BY block, quarter_index
)
SELECT block, printf('%dT%d', quarter_index % 4 + 1, quarter_index // 4) AS period,
    coalesce(n_lines, 0) AS n_lines, coalesce(n_entities, 0) AS n_entities,
    if(recency <= 12, recency, NULL) AS slot,
    slot IS NULL AND quarter_index IN (SELECT quarter_index FROM filed WHERE recency <= 12) AS zero_filled
FROM grid LEFT JOIN filed USING (block, quarter_index)
