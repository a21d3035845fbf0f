-- uses: attributed_lines
SELECT min(line_id) AS first_line_id, entity_id, period, account, opening, closing, count(*) AS n_lines,
    sum(movement) - (closing - opening) AS excess_movement
FROM attributed_lines
GROUP BY entity_id, period, account, opening, closing
HAVING count(*) > 1
