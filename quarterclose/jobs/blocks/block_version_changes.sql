-- uses: keyed_block_rows
WITH older AS (
    SELECT folder, block, entity_id, period, sum(total) AS old_total
    FROM keyed_block_rows WHERE recency = 2 GROUP BY ALL
), newer AS (
    SELECT folder, block, entity_id, period, sum(total) AS new_total
    FROM keyed_block_rows WHERE recency = 1 AND n_versions > 1 GROUP BY ALL
)
SELECT folder, block, entity_id, period,
    CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    old_total, new_total, coalesce(new_total, 0) - coalesce(old_total, 0) AS difference
FROM older FULL JOIN newer USING (folder, block, entity_id, period)
WHERE old_total IS DISTINCT FROM new_total
