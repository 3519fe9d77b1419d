-- Flash loans with a positive amount: amount, fee, receiver and USD value.
WITH e AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM lending_events WHERE event_name = 'FlashLoan' AND amount > 0),
registry AS ({{token_registry}}),
prices AS (SELECT blockchain, contract_address, minute, avg(DISTINCT price) AS price FROM minute_prices
           WHERE blockchain IS NOT NULL AND contract_address IS NOT NULL GROUP BY ALL)
SELECT e.blockchain, e.project, e.version, e.user_address AS recipient,
       CAST(e.amount AS DOUBLE) / power(10, coalesce(r.decimals, 18)) AS amount,
       CAST(e.premium AS DOUBLE) / power(10, coalesce(r.decimals, 18)) AS fee,
       CAST(e.amount AS DOUBLE) / power(10, coalesce(r.decimals, 18)) * p.price AS amount_usd,
       e.reserve AS token_address, r.symbol, e.contract_address AS project_contract_address,
       CAST(date_trunc('month', timezone('UTC', e.evt_block_time)) AS DATE) AS block_month,
       e.evt_block_time AS block_time, e.evt_block_number AS block_number, e.evt_tx_hash AS tx_hash, e.evt_index
FROM e
LEFT JOIN registry r ON r.blockchain = e.blockchain AND r.contract_address = e.reserve
LEFT JOIN prices p ON p.blockchain = e.blockchain AND p.contract_address = e.reserve
                  AND p.minute = date_trunc('minute', e.evt_block_time)
