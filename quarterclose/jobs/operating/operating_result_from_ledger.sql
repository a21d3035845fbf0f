-- uses: strict_lines, current_registry
SELECT period, entity_id, trade_name, modality,
    sum(if(account <> '41', movement, 0)) AS earned_premiums,
    sum(if(account = '41', movement, 0)) AS acct_41,
    earned_premiums - acct_41 AS simple_operating_result
FROM strict_lines JOIN current_registry USING (entity_id)
WHERE account IN ('311', '312', '32', '41')
GROUP BY period, entity_id, trade_name, modality
