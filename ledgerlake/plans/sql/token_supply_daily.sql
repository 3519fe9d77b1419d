-- Minted, burned and outstanding amount of each token on every day since its first mint or burn.
WITH ev AS (
    SELECT DISTINCT blockchain, evt_tx_hash, evt_index, contract_address, from_address, to_address, value,
           CAST(evt_block_time AS DATE) AS day
    FROM token_transfers
), moves AS (
    SELECT blockchain, contract_address, day, CAST(value AS HUGEINT) AS minted, CAST(0 AS HUGEINT) AS burned
    FROM ev WHERE from_address = from_hex('0000000000000000000000000000000000000000')
    UNION ALL
    SELECT blockchain, contract_address, day, CAST(0 AS HUGEINT), CAST(value AS HUGEINT)
    FROM ev WHERE to_address = from_hex('0000000000000000000000000000000000000000')
), tokens AS (
    SELECT blockchain, contract_address, min(day) AS first_day FROM moves GROUP BY ALL
), days AS (
    SELECT blockchain, contract_address, CAST(unnest(range(first_day, DATE '2024-03-11', INTERVAL 1 DAY)) AS DATE) AS day FROM tokens
), supply AS (
    SELECT d.blockchain, d.contract_address, d.day,
           coalesce(sum(m.minted) FILTER (WHERE m.day = d.day), 0) AS minted,
           coalesce(sum(m.burned) FILTER (WHERE m.day = d.day), 0) AS burned, sum(m.minted) - sum(m.burned) AS supply
    FROM days d JOIN moves m ON m.blockchain = d.blockchain AND m.contract_address = d.contract_address AND m.day <= d.day
    GROUP BY ALL
)
SELECT blockchain, contract_address, day, CAST(minted AS VARCHAR) AS minted_raw, CAST(burned AS VARCHAR) AS burned_raw,
       CAST(supply AS VARCHAR) AS supply_raw
FROM supply WHERE supply >= 0
