-- uses: clean_ledger_lines
SELECT CASE grouping(period, account) WHEN 0 THEN 'account' WHEN 1 THEN 'period' ELSE 'all' END AS level,
    period, account, count(*) AS n_lines, count(DISTINCT entity_id) AS n_entities,
    count(DISTINCT period) AS n_periods, coalesce(sum(movement), 0) AS movement
FROM clean_ledger_lines
WHERE period IS NOT NULL
GROUP BY ROLLUP (period, account)
