-- uses: attributed_lines, merge_refilings
WITH refiled AS (
    SELECT DISTINCT entity_id, period, filing_id FROM merge_refilings WHERE origin = 'refiling'
), older AS (
    SELECT entity_id, period, account, sum(movement) AS old_movement FROM attributed_lines GROUP BY ALL
), newer AS (
    SELECT entity_id, period, account, sum(movement) AS new_movement FROM merge_refilings GROUP BY ALL
)
SELECT entity_id, period, account, filing_id,
    CASE WHEN old_movement IS NULL THEN 'added' WHEN new_movement IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    old_movement, new_movement, coalesce(new_movement, 0) - coalesce(old_movement, 0) AS difference
FROM (FROM older FULL JOIN newer USING (entity_id, period, account)) JOIN refiled USING (entity_id, period)
WHERE account <> '' AND old_movement IS DISTINCT FROM new_movement
