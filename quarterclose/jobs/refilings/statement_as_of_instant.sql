-- At 2025-12-01 12:00:00 UTC.
-- uses: typed_lines, filing_version_history, statement_accounts
WITH instant AS (SELECT TIMESTAMP '2025-12-01 12:00:00' AS moment),
counting AS (
    SELECT line.* FROM instant, typed_lines line JOIN filing_version_history version USING (entity_id, period)
    WHERE (line.filing_id, line.filed_at) IS NOT DISTINCT FROM (version.filing_id, version.valid_from)
        AND coalesce(valid_from, landed_at) <= moment AND coalesce(valid_to > moment, true)
    UNION ALL
    SELECT typed_lines.* FROM instant, typed_lines WHERE origin = 'ledger' AND entity_id IS NULL AND landed_at <= moment
), kept AS (
    SELECT * FROM counting JOIN statement_accounts USING (account)
    WHERE period[3:6] BETWEEN '2021' AND '2025'
    QUALIFY dense_rank() OVER (PARTITION BY block ORDER BY quarter_index DESC) <= 12 AND entity_id IS NOT NULL
)
SELECT entity_id, period, filing_id, filed_at AS valid_from,
    sum(if(account IN ('311', '312', '313', '32'), movement, 0)) AS premiums,
    sum(if(account IN ('411', '414'), movement, 0)) AS claims,
    sum(if(block = 'underwriting', sign * movement, 0)) AS underwriting_result,
    sum(if(account = '331', movement, 0)) AS acct_331,
    sum(if(account = '332', movement, 0)) AS acct_332,
    sum(if(account = '333', movement, 0)) AS acct_333,
    sum(if(account = '34', movement, 0)) AS acct_34,
    sum(if(account = '441', movement, 0)) AS acct_441,
    sum(if(account = '442', movement, 0)) AS acct_442,
    sum(if(block IN ('underwriting', 'other_operating'), sign * movement, 0)) AS gross_result,
    sum(if(block NOT IN ('financial_equity', 'taxes'), sign * movement, 0)) AS operating_result,
    sum(if(account IN ('35', '45'), sign * movement, 0)) AS financial_result,
    sum(if(account IN ('36', '47'), sign * movement, 0)) AS equity_result,
    sum(if(block <> 'taxes', sign * movement, 0)) AS pre_tax_result,
    sum(if(account = '6111', movement, 0)) AS acct_6111,
    sum(if(account = '6112', movement, 0)) AS acct_6112,
    sum(if(account = '6119', movement, 0)) AS acct_6119,
    sum(if(account = '612', movement, 0)) AS acct_612,
    sum(sign * movement) AS net_result
FROM kept
GROUP BY entity_id, period, filing_id, filed_at
