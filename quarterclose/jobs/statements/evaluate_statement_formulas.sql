-- Follows every path from a measure down to an account. A path that meets a measure twice is a circle.
-- uses: attributed_lines
WITH RECURSIVE paths AS (
    SELECT measure_name, operand, factor::BIGINT AS factor, [measure_name] AS visited FROM statement_formulas
    UNION ALL
    SELECT paths.measure_name, inner_term.operand, paths.factor * inner_term.factor, list_append(visited, paths.operand)
    FROM paths JOIN statement_formulas AS inner_term ON inner_term.measure_name = paths.operand
    WHERE NOT list_contains(visited, paths.operand)
), defined AS (
    SELECT measure_name, max(len(visited))::INT AS depth
    FROM paths GROUP BY measure_name HAVING NOT bool_or(list_contains(visited, operand))
), amounts AS (
    SELECT entity_id, period, measure_name, sum(factor * movement) AS amount
    FROM attributed_lines JOIN paths ON operand = account
    WHERE operand NOT IN (SELECT measure_name FROM statement_formulas)
    GROUP BY ALL
)
SELECT entity_id, period, measure_name, depth, coalesce(amount, 0) AS amount
FROM (SELECT DISTINCT entity_id, period, unnest((SELECT list(measure_name) FROM defined)) AS measure_name
    FROM attributed_lines)
JOIN defined USING (measure_name)
LEFT JOIN amounts USING (entity_id, period, measure_name)
