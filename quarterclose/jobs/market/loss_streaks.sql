-- uses: statement_history
WITH losses AS (
    SELECT *, year * 4 + quarter AS place,
        place - row_number() OVER (PARTITION BY entity_id ORDER BY year, quarter) AS streak
    FROM statement_history WHERE net_result < 0
)
SELECT entity_id, arg_min(period, place) AS first_period, arg_max(period, place) AS last_period,
    count(*)::INT AS n_quarters, sum(net_result) AS total_net_result,
    max(place) = (SELECT max(year * 4 + quarter) FROM statement_history) AS ongoing
FROM losses
GROUP BY entity_id, streak
HAVING count(*) >= 2
