-- uses: market_results
SELECT entity_id, period, modality, loss_ratio,
    count(*) OVER segment AS n_peers,
    median(loss_ratio) OVER segment AS peer_median,
    percent_rank() OVER (PARTITION BY period, modality ORDER BY loss_ratio) AS peer_percentile
FROM market_results
WHERE premiums > 0
WINDOW segment AS (PARTITION BY period, modality)
