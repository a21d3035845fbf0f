-- uses: attributed_lines, current_registry
WITH distinct_lines AS (
    SELECT DISTINCT entity_id, period, account, opening, closing, movement
    FROM attributed_lines WHERE account IN ('311', '312', '313', '32', '411', '414')
)
SELECT period, coalesce(modality, 'unknown') AS modality, count(*) AS n_lines,
    sum(if(account LIKE '3%', movement, 0)) AS premiums, sum(if(account LIKE '4%', movement, 0)) AS claims
FROM distinct_lines LEFT JOIN current_registry USING (entity_id)
GROUP BY ALL
