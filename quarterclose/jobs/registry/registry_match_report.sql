-- uses: typed_lines, current_registry
WITH filers AS (
    SELECT entity_id, count(*) AS n_lines, count(DISTINCT reg_ans) AS n_spellings
    FROM typed_lines WHERE origin = 'ledger' AND entity_id IS NOT NULL GROUP BY entity_id
)
SELECT entity_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_spellings, 0) AS n_spellings,
    coalesce(n_entries, 0) AS n_registry_rows,
    CASE WHEN n_entries IS NULL THEN 'unlisted' WHEN filers.n_lines IS NULL THEN 'no_lines'
        WHEN n_entries > 1 THEN 'listed_repeatedly' ELSE 'matched' END AS status
FROM filers FULL JOIN current_registry USING (entity_id)
