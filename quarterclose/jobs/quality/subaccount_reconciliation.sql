-- uses: account_sums
SELECT entity_id, period, total.account, count(*) AS n_children, total.movement,
    sum(child.movement) AS children_movement, total.movement - sum(child.movement) AS difference
FROM account_sums AS total JOIN account_sums AS child USING (entity_id, period)
WHERE child.account[:-2] = total.account
GROUP BY entity_id, period, total.account, total.movement
HAVING difference <> 0
