-- Net daily flow per holding, running balance and recency rank (exact, NULL past 38 digits).
WITH enriched AS ({{token_transfers_enriched}}),
legs AS (
    SELECT blockchain, block_time, token_standard, contract_address, from_address AS wallet_address,
           -CAST(amount_raw AS HUGEINT) AS amount FROM enriched
    UNION ALL
    SELECT blockchain, block_time, token_standard, contract_address, to_address, CAST(amount_raw AS HUGEINT) FROM enriched
), daily AS (
    SELECT blockchain, wallet_address, token_standard, contract_address,
           CAST(timezone('UTC', block_time) AS DATE) AS day, sum(amount) AS net
    FROM legs GROUP BY ALL
), run AS (
    SELECT *, sum(net) OVER (PARTITION BY blockchain, wallet_address, token_standard, contract_address ORDER BY day
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal,
           row_number() OVER (PARTITION BY blockchain, wallet_address, token_standard, contract_address
                              ORDER BY day DESC) AS recency_index
    FROM daily
)
SELECT blockchain, wallet_address, token_standard, contract_address, day,
       CASE WHEN abs(net) < CAST('100000000000000000000000000000000000000' AS HUGEINT) THEN CAST(net AS DECIMAL(38, 0)) END AS net_amount_raw,
       CASE WHEN abs(bal) < CAST('100000000000000000000000000000000000000' AS HUGEINT) THEN CAST(bal AS DECIMAL(38, 0)) END AS balance_raw,
       recency_index,
       NOT (abs(net) < CAST('100000000000000000000000000000000000000' AS HUGEINT)
            AND abs(bal) < CAST('100000000000000000000000000000000000000' AS HUGEINT)) AS overflow
FROM run
