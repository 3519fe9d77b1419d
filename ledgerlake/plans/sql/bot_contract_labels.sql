-- Contracts whose incoming transactions are many and concentrated on few senders.
WITH c AS (
    SELECT blockchain, to_address AS address, count(*) AS n, count(DISTINCT from_address) AS s,
           (epoch(max(block_time)) - epoch(min(block_time))) / 3600.0 AS h
    FROM txs WHERE to_address IS NOT NULL GROUP BY blockchain, to_address
)
SELECT blockchain, address, 'likely bot contracts' AS name, 'likely bots' AS category,
       'likely_bot_contracts' AS model_name, 'persona' AS label_type
FROM c
WHERE n >= 100 AND ((h = 0 OR n / s / h >= 25)
                    OR (n >= 2500 AND s <= 30 AND (h = 0 OR n / h >= 0.5))
                    OR (n >= 2500 AND n / s >= 1000 AND (h = 0 OR n / h >= 0.5)))
