-- Daily single-item sale statistics per collection through 2024-03-10, idle days as zero.
WITH s AS (SELECT * FROM ({{nft_trades_enriched}}) t WHERE nft_amount = 1 AND trade_type = 'single'),
daily AS (
    SELECT blockchain, nft_contract_address, block_date AS day, count(*) AS trades, sum(price) AS volume,
           coalesce(sum(price_usd), 0) AS volume_usd,
           list_sort(list(price))[CAST(ceil(0.05 * count(*)) AS BIGINT)] AS price_p05,
           min(price) AS price_min, max(price) AS price_max
    FROM s GROUP BY ALL
), spine AS (
    SELECT blockchain, nft_contract_address, CAST(d.d AS DATE) AS day
    FROM (SELECT blockchain, nft_contract_address, min(block_date) AS first FROM s GROUP BY ALL) f,
         generate_series(f.first, DATE '2024-03-10', INTERVAL 1 DAY) d(d)
)
SELECT sp.blockchain, sp.nft_contract_address, sp.day, coalesce(d.trades, 0) AS trades,
       coalesce(d.volume, 0.0) AS volume, coalesce(d.volume_usd, 0.0) AS volume_usd, d.price_p05, d.price_min, d.price_max
FROM spine sp LEFT JOIN daily d USING (blockchain, nft_contract_address, day)
