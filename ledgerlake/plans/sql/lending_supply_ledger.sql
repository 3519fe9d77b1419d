-- Supply-side ledger: deposits positive, withdrawals and liquidated collateral negative, priced at the minute.
WITH e AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM lending_events
           WHERE event_name IN ('Supply', 'Withdraw', 'LiquidationCall')),
registry AS ({{token_registry}}),
prices AS (SELECT blockchain, contract_address, minute, avg(DISTINCT price) AS price FROM minute_prices
           WHERE blockchain IS NOT NULL AND contract_address IS NOT NULL GROUP BY ALL),
x AS (
    SELECT e.*, CASE WHEN event_name = 'LiquidationCall' THEN collateral_asset ELSE reserve END AS token,
           CASE event_name WHEN 'Supply' THEN amount WHEN 'Withdraw' THEN -amount ELSE -liquidated_collateral_amount END AS raw
    FROM e
)
SELECT x.blockchain, x.project, x.version,
       CASE x.event_name WHEN 'Supply' THEN 'deposit' WHEN 'Withdraw' THEN 'withdraw' ELSE 'deposit_liquidation' END AS transaction_type,
       x.token AS token_address, r.symbol, x.user_address AS depositor,
       CASE WHEN x.event_name = 'Supply' THEN x.on_behalf_of END AS on_behalf_of,
       CASE WHEN x.event_name = 'Withdraw' THEN x.on_behalf_of WHEN x.event_name = 'LiquidationCall' THEN x.liquidator END AS withdrawn_to,
       CASE WHEN x.event_name = 'LiquidationCall' THEN x.liquidator END AS liquidator,
       CAST(x.raw AS DOUBLE) / power(10, coalesce(r.decimals, 18)) AS amount,
       CAST(x.raw AS DOUBLE) / power(10, coalesce(r.decimals, 18)) * p.price AS amount_usd,
       CAST(date_trunc('month', timezone('UTC', x.evt_block_time)) AS DATE) AS block_month,
       x.evt_block_time AS block_time, x.evt_block_number AS block_number, x.contract_address AS project_contract_address,
       x.evt_tx_hash AS tx_hash, x.evt_index
FROM x
LEFT JOIN registry r ON r.blockchain = x.blockchain AND r.contract_address = x.token
LEFT JOIN prices p ON p.blockchain = x.blockchain AND p.contract_address = x.token
                  AND p.minute = date_trunc('minute', x.evt_block_time)
