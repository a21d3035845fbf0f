-- Balances and movement per operator, quarter and account.
-- uses: attributed_lines
SELECT entity_id, period, quarter_index, account,
    sum(opening) AS opening, sum(closing) AS closing, sum(movement) AS movement
FROM attributed_lines
WHERE account <> ''
GROUP BY ALL
