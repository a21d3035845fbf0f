-- uses: market_results
SELECT if(grouping(modality) = 1, 'market', 'modality') AS level, period, modality,
    count(*) AS n_entities, count(*) FILTER (net_result < 0) AS n_loss_making,
    sum(premiums) AS premiums, sum(claims) AS claims,
    sum(operating_result) AS operating_result, sum(net_result) AS net_result,
    if(sum(premiums) > 0, sum(claims)::DOUBLE / sum(premiums)::DOUBLE, NULL) AS loss_ratio
FROM market_results
GROUP BY GROUPING SETS ((period, modality), (period))
