-- Borrow-side ledger: borrows positive, repayments and liquidated debt negative, priced at the minute.
WITH e AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM lending_events
           WHERE event_name IN ('Borrow', 'Repay', 'LiquidationCall')),
registry AS ({{token_registry}}),
prices AS (SELECT blockchain, contract_address, minute, avg(DISTINCT price) AS price FROM minute_prices
           WHERE blockchain IS NOT NULL AND contract_address IS NOT NULL GROUP BY ALL)
SELECT e.blockchain, e.project, e.version,
       CASE e.event_name WHEN 'Borrow' THEN 'borrow' WHEN 'Repay' THEN 'repay' ELSE 'borrow_liquidation' END AS transaction_type,
       CASE WHEN e.event_name = 'Borrow' THEN CASE e.interest_rate_mode WHEN 1 THEN 'stable' WHEN 2 THEN 'variable' END END AS loan_type,
       e.reserve AS token_address, r.symbol, e.user_address AS borrower,
       CASE WHEN e.event_name = 'Borrow' THEN e.on_behalf_of END AS on_behalf_of,
       CASE WHEN e.event_name = 'Repay' THEN e.on_behalf_of WHEN e.event_name = 'LiquidationCall' THEN e.liquidator END AS repayer,
       CASE WHEN e.event_name = 'LiquidationCall' THEN e.liquidator END AS liquidator,
       (CASE WHEN e.event_name = 'Borrow' THEN 1 ELSE -1 END) * CAST(e.amount AS DOUBLE) / power(10, coalesce(r.decimals, 18)) AS amount,
       (CASE WHEN e.event_name = 'Borrow' THEN 1 ELSE -1 END) * CAST(e.amount AS DOUBLE) / power(10, coalesce(r.decimals, 18)) * p.price AS amount_usd,
       CAST(date_trunc('month', timezone('UTC', e.evt_block_time)) AS DATE) AS block_month,
       e.evt_block_time AS block_time, e.evt_block_number AS block_number, e.contract_address AS project_contract_address,
       e.evt_tx_hash AS tx_hash, e.evt_index
FROM e
LEFT JOIN registry r ON r.blockchain = e.blockchain AND r.contract_address = e.reserve
LEFT JOIN prices p ON p.blockchain = e.blockchain AND p.contract_address = e.reserve
                  AND p.minute = date_trunc('minute', e.evt_block_time)
