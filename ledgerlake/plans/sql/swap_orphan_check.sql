-- Swaps whose pool is unknown, and pool tokens without metadata.
WITH s AS (
    SELECT DISTINCT blockchain, evt_tx_hash, evt_index, contract_address FROM pair_swaps
    UNION
    SELECT DISTINCT blockchain, evt_tx_hash, evt_index, contract_address FROM pool_swaps
)
SELECT 'unknown_pool' AS kind, blockchain, contract_address AS address, count(*) AS events
FROM s WHERE NOT EXISTS (SELECT 1 FROM pools p WHERE p.blockchain = s.blockchain AND p.pool = s.contract_address)
GROUP BY ALL
UNION ALL
SELECT 'token_without_metadata', blockchain, address, count(DISTINCT pool)
FROM (SELECT blockchain, pool, token0 AS address FROM pools UNION ALL SELECT blockchain, pool, token1 FROM pools) t
WHERE NOT EXISTS (SELECT 1 FROM erc20_tokens e WHERE e.blockchain = t.blockchain AND e.contract_address = t.address)
GROUP BY ALL
