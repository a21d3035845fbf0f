-- uses: latest_block_files, statement_accounts
WITH expected AS (
    SELECT DISTINCT folder, unnest((SELECT list(DISTINCT block) FROM statement_accounts)) AS block FROM folder_files
), chosen AS (
    SELECT *, file_id NOT IN (SELECT file_id FROM block_rows) AND file_id IS NOT NULL AS is_empty
    FROM expected LEFT JOIN latest_block_files USING (folder, block)
), partial_periods AS (
    SELECT folder, trimestre
    FROM latest_block_files AS latest JOIN block_rows USING (file_id)
    WHERE trimestre IS NOT NULL
    GROUP BY folder, trimestre
    HAVING count(DISTINCT file_id) < (SELECT count(*) FROM latest_block_files WHERE folder = latest.folder)
)
SELECT folder,
    coalesce(list(block ORDER BY block) FILTER (file_id IS NULL), []) AS missing_blocks,
    coalesce(list(block ORDER BY block) FILTER (is_empty), []) AS empty_blocks,
    min(version_date) AS oldest_version,
    max(version_date) AS newest_version,
    count(DISTINCT coalesce(version_date::VARCHAR, 'undated')) FILTER (file_id IS NOT NULL) > 1 AS mixed_versions,
    (SELECT coalesce(list(trimestre ORDER BY trimestre), []) FROM partial_periods WHERE folder = chosen.folder)
        AS partial_periods,
    count(file_id) = 5 AND NOT bool_or(is_empty AND block = 'underwriting') AS can_consolidate
FROM chosen
GROUP BY folder
