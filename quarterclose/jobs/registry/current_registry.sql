-- uses: registry_entries
SELECT entity_id,
    last(trade_name ORDER BY row_id) FILTER (trade_name IS NOT NULL) AS trade_name,
    last(modality ORDER BY row_id) FILTER (modality IS NOT NULL) AS modality,
    count(*) AS n_entries,
    max(row_id) AS last_row_id
FROM registry_entries
GROUP BY entity_id
