-- Type-2 balance history: one row per block where a holding's balance changed.
WITH e AS ({{token_transfers_enriched}}),
legs AS (
    SELECT blockchain, from_address AS wallet_address, token_standard, contract_address, block_number, block_time,
           -CAST(amount_raw AS HUGEINT) AS amount FROM e
    UNION ALL
    SELECT blockchain, to_address, token_standard, contract_address, block_number, block_time, CAST(amount_raw AS HUGEINT) FROM e
), blocks AS (
    SELECT blockchain, wallet_address, token_standard, contract_address, block_number, min(block_time) AS valid_from,
           sum(amount) AS net
    FROM legs GROUP BY ALL HAVING sum(amount) <> 0
), run AS (
    SELECT *, sum(net) OVER (PARTITION BY blockchain, wallet_address, token_standard, contract_address
                             ORDER BY block_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal,
           lead(valid_from) OVER (PARTITION BY blockchain, wallet_address, token_standard, contract_address
                                  ORDER BY block_number) - INTERVAL 1 MILLISECOND AS valid_to
    FROM blocks
)
SELECT blockchain, wallet_address, token_standard, contract_address, block_number, valid_from, valid_to,
       CASE WHEN abs(bal) < CAST('100000000000000000000000000000000000000' AS HUGEINT) THEN CAST(bal AS DECIMAL(38, 0)) END AS balance_raw,
       NOT (abs(bal) < CAST('100000000000000000000000000000000000000' AS HUGEINT)) AS overflow
FROM run
