-- uses: statement_history
WITH pairs AS (
    SELECT own.entity_id, own.period, own.premiums AS own_premiums, past.premiums, past.claims, past.net_result,
        (own.year - past.year) * 4 + own.quarter - past.quarter AS age
    FROM statement_history AS own JOIN statement_history AS past USING (entity_id)
), sums AS (
    SELECT entity_id, period, own_premiums,
        count(*) FILTER (age < 4)::INT AS n_quarters,
        sum(premiums) FILTER (age < 4) AS trailing_premiums,
        sum(claims) FILTER (age < 4) AS trailing_claims,
        sum(net_result) FILTER (age < 4) AS trailing_net_result,
        sum(premiums) FILTER (age = 4) AS year_ago_premiums
    FROM pairs WHERE age >= 0 GROUP BY ALL
)
SELECT entity_id, period, n_quarters, trailing_premiums, trailing_claims, trailing_net_result,
    if(trailing_premiums > 0, trailing_claims::DOUBLE / trailing_premiums::DOUBLE, NULL) AS trailing_loss_ratio,
    own_premiums AS premiums, year_ago_premiums,
    if(year_ago_premiums > 0, (own_premiums - year_ago_premiums)::DOUBLE / year_ago_premiums::DOUBLE, NULL)
        AS premium_growth
FROM sums
