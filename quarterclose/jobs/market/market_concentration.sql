-- uses: market_results
WITH shares AS (
    SELECT *, premiums::DOUBLE / sum(premiums) OVER (PARTITION BY period, modality)::DOUBLE AS market_share
    FROM market_results WHERE premiums > 0
)
SELECT period, modality, row_number() OVER league::INT AS league_rank, entity_id, trade_name, premiums, market_share,
    sum(market_share) OVER league AS cumulative_share,
    count(*) OVER segment AS n_entities,
    sum(market_share * market_share) OVER segment AS concentration
FROM shares
WINDOW segment AS (PARTITION BY period, modality),
    league AS (PARTITION BY period, modality ORDER BY premiums DESC, entity_id)
QUALIFY league_rank <= 5
