-- uses: account_sums
SELECT entity_id, account, later.period, earlier.closing AS previous_closing, later.opening,
    later.opening - earlier.closing AS difference
FROM account_sums AS later JOIN account_sums AS earlier USING (entity_id, account)
WHERE later.quarter_index = earlier.quarter_index + 1 AND later.period NOT LIKE '1T%'
    AND later.opening <> earlier.closing
