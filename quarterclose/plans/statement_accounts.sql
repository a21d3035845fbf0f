-- The accounts of the income statement. Those that start with 3 are income; the others are expenses.
SELECT *, CASE WHEN account LIKE '3%' THEN 1 ELSE -1 END AS sign
FROM (
    SELECT 'underwriting' AS block, unnest(['311', '312', '313', '32', '411', '414']) AS account
    UNION ALL SELECT 'other_operating', unnest(['331', '332', '333', '34', '441', '442'])
    UNION ALL SELECT 'operating_adjustment', unnest(['314', '315', '443', '43', '46', '415', '416'])
    UNION ALL SELECT 'financial_equity', unnest(['35', '36', '45', '47'])
    UNION ALL SELECT 'taxes', unnest(['6111', '6112', '6119', '612'])
)
