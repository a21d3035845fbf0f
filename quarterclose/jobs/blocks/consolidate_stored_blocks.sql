-- uses: keyed_block_rows, consolidation_readiness
SELECT folder, entity_id, period,
    coalesce(sum(contraprestacoes) FILTER (block = 'underwriting'), 0) AS premiums,
    coalesce(sum(eventos_liquidos) FILTER (block = 'underwriting'), 0) AS claims,
    coalesce(sum(resultado) FILTER (block = 'underwriting'), 0) AS underwriting_result,
    coalesce(sum(c331) FILTER (block = 'other_operating'), 0) AS acct_331,
    coalesce(sum(c332) FILTER (block = 'other_operating'), 0) AS acct_332,
    coalesce(sum(c333) FILTER (block = 'other_operating'), 0) AS acct_333,
    coalesce(sum(c34) FILTER (block = 'other_operating'), 0) AS acct_34,
    coalesce(sum(c441) FILTER (block = 'other_operating'), 0) AS acct_441,
    coalesce(sum(c442) FILTER (block = 'other_operating'), 0) AS acct_442,
    underwriting_result + sum(if(block = 'other_operating', total, 0)) AS gross_result,
    gross_result + sum(if(block = 'operating_adjustment', total, 0)) AS operating_result,
    coalesce(sum(resultado_financeiro) FILTER (block = 'financial_equity'), 0) AS financial_result,
    coalesce(sum(resultado_patrimonial) FILTER (block = 'financial_equity'), 0) AS equity_result,
    operating_result + sum(if(block = 'financial_equity', total, 0)) AS pre_tax_result,
    coalesce(sum(c6111) FILTER (block = 'taxes'), 0) AS acct_6111,
    coalesce(sum(c6112) FILTER (block = 'taxes'), 0) AS acct_6112,
    coalesce(sum(c6119) FILTER (block = 'taxes'), 0) AS acct_6119,
    coalesce(sum(c612) FILTER (block = 'taxes'), 0) AS acct_612,
    pre_tax_result - sum(if(block = 'taxes', total, 0)) AS net_result
FROM keyed_block_rows JOIN consolidation_readiness USING (folder)
WHERE recency = 1 AND can_consolidate
GROUP BY folder, entity_id, period
