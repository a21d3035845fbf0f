-- uses: attributed_lines
WITH weighted AS (
    SELECT *, sum(abs(movement)) OVER (PARTITION BY period ORDER BY line_id) AS running_total FROM attributed_lines
), points AS (
    SELECT period, sum(abs(movement)) AS total, unnest(range(1, 101)) AS k
    FROM attributed_lines GROUP BY period HAVING total > 0
), hits AS (
    SELECT min(line_id) AS line_id
    FROM points JOIN weighted USING (period)
    WHERE running_total * 200 >= (2 * k - 1) * total
    GROUP BY period, k
)
SELECT line_id, period, entity_id, account, movement, running_total, count(*)::INT AS n_hits
FROM weighted JOIN hits USING (line_id)
GROUP BY ALL
