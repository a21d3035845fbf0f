-- The statement history with each operator's current name and modality, and its loss ratio.
-- uses: statement_history, current_registry
SELECT statement_history.*, trade_name, coalesce(modality, 'unknown') AS modality,
    if(premiums > 0, (claims * 100)::HUGEINT / (premiums * 100)::HUGEINT, NULL) AS loss_ratio
FROM statement_history LEFT JOIN current_registry USING (entity_id)
