-- uses: stated_values
SELECT workbook, field, entity_id, count(*) AS n_values, list(value ORDER BY value)[:5] AS sample
FROM stated_values
GROUP BY ALL
HAVING count(*) > 1
