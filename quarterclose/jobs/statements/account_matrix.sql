-- uses: attributed_lines, statement_accounts
SELECT entity_id, period,
    sum(if(account = '311', movement, 0)) AS acct_311,
    sum(if(account = '312', movement, 0)) AS acct_312,
    sum(if(account = '313', movement, 0)) AS acct_313,
    sum(if(account = '314', movement, 0)) AS acct_314,
    sum(if(account = '315', movement, 0)) AS acct_315,
    sum(if(account = '32', movement, 0)) AS acct_32,
    sum(if(account = '331', movement, 0)) AS acct_331,
    sum(if(account = '332', movement, 0)) AS acct_332,
    sum(if(account = '333', movement, 0)) AS acct_333,
    sum(if(account = '34', movement, 0)) AS acct_34,
    sum(if(account = '35', movement, 0)) AS acct_35,
    sum(if(account = '36', movement, 0)) AS acct_36,
    sum(if(account = '411', movement, 0)) AS acct_411,
    sum(if(account = '414', movement, 0)) AS acct_414,
    sum(if(account = '415', movement, 0)) AS acct_415,
    sum(if(account = '416', movement, 0)) AS acct_416,
    sum(if(account = '43', movement, 0)) AS acct_43,
    sum(if(account = '441', movement, 0)) AS acct_441,
    sum(if(account = '442', movement, 0)) AS acct_442,
    sum(if(account = '443', movement, 0)) AS acct_443,
    sum(if(account = '45', movement, 0)) AS acct_45,
    sum(if(account = '46', movement, 0)) AS acct_46,
    sum(if(account = '47', movement, 0)) AS acct_47,
    sum(if(account = '6111', movement, 0)) AS acct_6111,
    sum(if(account = '6112', movement, 0)) AS acct_6112,
    sum(if(account = '6119', movement, 0)) AS acct_6119,
    sum(if(account = '612', movement, 0)) AS acct_612
FROM attributed_lines JOIN statement_accounts USING (account)
GROUP BY entity_id, period
