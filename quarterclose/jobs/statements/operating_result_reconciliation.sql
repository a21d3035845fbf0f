-- uses: attributed_lines
WITH parts AS (
    SELECT entity_id, period,
        sum(movement * CASE WHEN account IN ('311', '312', '32') THEN 1 WHEN account = '41' THEN -1 ELSE 0 END)
            AS simple_operating_result,
        sum(if(account = '313', movement, 0)) AS premium_gap,
        sum(movement * CASE WHEN account = '41' THEN 1 WHEN account IN ('411', '414') THEN -1 ELSE 0 END)
            AS claims_gap,
        sum(movement * CASE WHEN account IN ('331', '332', '333', '34') THEN 1
            WHEN account IN ('441', '442') THEN -1 ELSE 0 END) AS other_operating,
        sum(movement * CASE WHEN account IN ('314', '315') THEN 1
            WHEN account IN ('443', '43', '46', '415', '416') THEN -1 ELSE 0 END) AS operating_adjustment
    FROM attributed_lines
    WHERE account IN ('311', '312', '32', '41', '313', '411', '414', '331', '332', '333', '34', '441', '442',
        '314', '315', '443', '43', '46', '415', '416')
    GROUP BY entity_id, period
)
SELECT *,
    simple_operating_result + premium_gap + claims_gap + other_operating + operating_adjustment AS operating_result
FROM parts
