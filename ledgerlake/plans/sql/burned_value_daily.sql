-- Burned tokens per day, valued at the median trade price of the hour, else the hour before, else the hour after.
WITH trades AS ({{dex_trades}}),
registry AS ({{token_registry}}),
samples AS (
    SELECT blockchain, token_bought_address AS token, date_trunc('hour', block_time) AS hour, amount_usd / token_bought_amount AS price
    FROM trades WHERE amount_usd > 0 AND token_bought_amount > 0
    UNION ALL
    SELECT blockchain, token_sold_address, date_trunc('hour', block_time), amount_usd / token_sold_amount
    FROM trades WHERE amount_usd > 0 AND token_sold_amount > 0
), hourly AS (
    SELECT blockchain, token, hour, median(price) AS price FROM samples GROUP BY ALL HAVING count(*) >= 5
), burns AS (
    SELECT DISTINCT blockchain, evt_tx_hash, evt_index, contract_address, value, evt_block_time,
           date_trunc('hour', evt_block_time) AS hour
    FROM token_transfers WHERE to_address = from_hex('0000000000000000000000000000000000000000')
), valued AS (
    SELECT b.*, CAST(b.value AS DOUBLE) / power(10, r.decimals) AS tokens, coalesce(h.price, p.price, n.price) AS price
    FROM burns b
    LEFT JOIN registry r ON r.blockchain = b.blockchain AND r.contract_address = b.contract_address
    LEFT JOIN hourly h ON h.blockchain = b.blockchain AND h.token = b.contract_address AND h.hour = b.hour
    LEFT JOIN hourly p ON p.blockchain = b.blockchain AND p.token = b.contract_address AND p.hour = b.hour - INTERVAL 1 HOUR
    LEFT JOIN hourly n ON n.blockchain = b.blockchain AND n.token = b.contract_address AND n.hour = b.hour + INTERVAL 1 HOUR
)
SELECT blockchain, contract_address, CAST(evt_block_time AS DATE) AS day, count(*) AS burns, sum(tokens) AS tokens_burned,
       coalesce(sum(tokens * price), 0) AS usd_burned
FROM valued GROUP BY ALL
