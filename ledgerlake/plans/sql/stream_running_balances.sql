-- Exact net balance and latest event time per wallet and token (NULL with overflow past 38 digits).
WITH e AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM token_transfers),
l AS (
    SELECT blockchain, contract_address, to_address AS wallet_address, CAST(value AS HUGEINT) AS v, evt_block_time FROM e
    UNION ALL
    SELECT blockchain, contract_address, from_address, -CAST(value AS HUGEINT), evt_block_time FROM e
), g AS (
    SELECT blockchain, contract_address, wallet_address, sum(v) AS net, max(evt_block_time) AS last_block_time
    FROM l GROUP BY ALL
)
SELECT blockchain, contract_address, wallet_address,
       CASE WHEN abs(net) < CAST('100000000000000000000000000000000000000' AS HUGEINT) THEN CAST(net AS DECIMAL(38, 0)) END AS balance_raw,
       last_block_time, NOT (abs(net) < CAST('100000000000000000000000000000000000000' AS HUGEINT)) AS overflow
FROM g
