-- Daily exact net reserve change per pool and token.
WITH pools_ok AS (
    SELECT blockchain, pool, min(token0) AS token0, min(token1) AS token1
    FROM pools GROUP BY blockchain, pool HAVING count(DISTINCT (token0, token1)) = 1
), ev AS (
    SELECT DISTINCT blockchain, evt_tx_hash, evt_index, contract_address, evt_block_time,
           CAST(amount0_in AS HUGEINT) - CAST(amount0_out AS HUGEINT) AS d0,
           CAST(amount1_in AS HUGEINT) - CAST(amount1_out AS HUGEINT) AS d1
    FROM pair_swaps
    UNION
    SELECT DISTINCT blockchain, evt_tx_hash, evt_index, contract_address, evt_block_time,
           CAST(amount0 AS HUGEINT), CAST(amount1 AS HUGEINT)
    FROM pool_swaps
), d AS (
    SELECT e.blockchain, e.contract_address AS pool, o.token0 AS token_address, e.evt_block_time, e.d0 AS delta
    FROM ev e JOIN pools_ok o ON o.blockchain = e.blockchain AND o.pool = e.contract_address
    UNION ALL
    SELECT e.blockchain, e.contract_address, o.token1, e.evt_block_time, e.d1
    FROM ev e JOIN pools_ok o ON o.blockchain = e.blockchain AND o.pool = e.contract_address
)
SELECT blockchain, pool, token_address, CAST(timezone('UTC', evt_block_time) AS DATE) AS day,
       CASE WHEN abs(sum(delta)) < CAST('100000000000000000000000000000000000000' AS HUGEINT)
            THEN CAST(sum(delta) AS DECIMAL(38, 0)) END AS net_change,
       count(*) AS swaps
FROM d GROUP BY blockchain, pool, token_address, 4
