-- Each distinct transfer event priced with registry decimals and the minute price (capped USD).
WITH e AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM token_transfers),
registry AS ({{token_registry}}),
prices AS (SELECT blockchain, contract_address, minute, avg(DISTINCT price) AS price FROM minute_prices
           WHERE blockchain IS NOT NULL AND contract_address IS NOT NULL GROUP BY ALL),
a AS (
    SELECT e.*, r.symbol, CAST(e.value AS DOUBLE) / power(10, r.decimals) AS amount, p.price
    FROM e LEFT JOIN registry r ON r.blockchain = e.blockchain AND r.contract_address = e.contract_address
    LEFT JOIN prices p ON p.blockchain = e.blockchain AND p.contract_address = e.contract_address
                      AND p.minute = date_trunc('minute', e.evt_block_time)
)
SELECT blockchain, evt_tx_hash, evt_index, contract_address, evt_block_time, symbol, amount,
       CASE WHEN amount * price < 25000000000 THEN amount * price END AS amount_usd
FROM a
