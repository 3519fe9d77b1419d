-- USD price implied by each concentrated-liquidity swap, through the pool's priced token.
WITH registry AS ({{token_registry}}),
prices AS (
    SELECT blockchain, contract_address, minute, avg(DISTINCT price) AS price
    FROM minute_prices WHERE blockchain IS NOT NULL AND contract_address IS NOT NULL GROUP BY ALL
), good AS (
    SELECT blockchain, pool, min(token0) AS token0, min(token1) AS token1 FROM pools
    GROUP BY ALL HAVING count(DISTINCT (token0, token1)) = 1
), ev AS (
    SELECT DISTINCT blockchain, evt_tx_hash AS tx_hash, evt_index, evt_block_time AS block_time, contract_address AS pool, sqrt_price_x96
    FROM pool_swaps
), j AS (
    SELECT ev.*, g.token0, g.token1, p0.price AS usd0, p1.price AS usd1,
           power(CAST(sqrt_price_x96 AS DOUBLE) / power(2, 96), 2) * power(10, r0.decimals - r1.decimals) AS price,
           CASE WHEN p0.price IS NOT NULL AND r0.symbol IN ('USDX', 'WNAT', 'DUSD', 'WBTX') THEN 0
                WHEN p1.price IS NOT NULL AND r1.symbol IN ('USDX', 'WNAT', 'DUSD', 'WBTX') THEN 1
                WHEN p0.price IS NOT NULL THEN 0 WHEN p1.price IS NOT NULL THEN 1 END AS quote
    FROM ev JOIN good g ON g.blockchain = ev.blockchain AND g.pool = ev.pool
    LEFT JOIN registry r0 ON r0.blockchain = ev.blockchain AND r0.contract_address = g.token0
    LEFT JOIN registry r1 ON r1.blockchain = ev.blockchain AND r1.contract_address = g.token1
    LEFT JOIN prices p0 ON p0.blockchain = ev.blockchain AND p0.contract_address = g.token0 AND p0.minute = date_trunc('minute', block_time)
    LEFT JOIN prices p1 ON p1.blockchain = ev.blockchain AND p1.contract_address = g.token1 AND p1.minute = date_trunc('minute', block_time)
)
SELECT blockchain, tx_hash, evt_index, block_time, pool, price,
       CASE quote WHEN 0 THEN token1 WHEN 1 THEN token0 END AS token_address,
       CASE WHEN price <> 0 THEN CASE quote WHEN 0 THEN usd0 / price WHEN 1 THEN usd1 * price END END AS price_usd
FROM j
