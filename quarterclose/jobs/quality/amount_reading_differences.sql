-- uses: attributed_lines, plain_numbers
WITH readings AS (
    SELECT entity_id, period, movement, closed.strict_amount - opened.strict_amount AS strict_movement
    FROM attributed_lines
    LEFT JOIN plain_numbers AS opened ON opened.text = vl_saldo_inicial
    LEFT JOIN plain_numbers AS closed ON closed.text = vl_saldo_final
)
SELECT entity_id, period, count(*) AS n_lines,
    count(*) - count(strict_movement) AS n_rejected,
    count(*) FILTER (strict_movement <> movement) AS n_different,
    sum(movement) AS lenient_total,
    coalesce(sum(strict_movement), 0) AS strict_total
FROM readings
GROUP BY entity_id, period
HAVING n_rejected > 0 OR n_different > 0
