-- Exact received, sent and net totals per wallet and token, as base-10 text.
WITH ev AS (SELECT DISTINCT blockchain, evt_tx_hash, evt_index, contract_address, from_address, to_address, value
            FROM token_transfers),
legs AS (
    SELECT blockchain, contract_address, to_address AS wallet_address, CAST(value AS HUGEINT) AS received,
           CAST(0 AS HUGEINT) AS sent FROM ev
    UNION ALL
    SELECT blockchain, contract_address, from_address, CAST(0 AS HUGEINT), CAST(value AS HUGEINT) FROM ev
)
SELECT blockchain, contract_address, wallet_address, CAST(sum(received) AS VARCHAR) AS received,
       CAST(sum(sent) AS VARCHAR) AS sent, CAST(sum(received) - sum(sent) AS VARCHAR) AS net, count(*) AS events
FROM legs GROUP BY blockchain, contract_address, wallet_address
