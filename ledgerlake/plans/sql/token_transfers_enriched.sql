-- Native value moves from call traces and token Transfer events in one priced table.
WITH registry AS ({{token_registry}}),
prices AS (SELECT blockchain, contract_address, minute, avg(DISTINCT price) AS price FROM minute_prices
           WHERE blockchain IS NOT NULL AND contract_address IS NOT NULL GROUP BY ALL),
native AS (SELECT minute, avg(DISTINCT price) AS price FROM minute_prices
           WHERE blockchain IS NULL AND contract_address IS NULL AND symbol = 'NAT' GROUP BY minute),
n AS (
    SELECT tr.blockchain, tr.block_time, tr.block_number, tr.tx_hash, CAST(NULL AS BIGINT) AS evt_index,
           tr.trace_address, 'native' AS token_standard, tx.from_address AS tx_from, tx.to_address AS tx_to,
           tx.tx_index, tr.from_address, coalesce(tr.to_address, tr.address) AS to_address,
           CAST(NULL AS BLOB) AS contract_address, 'NAT' AS symbol, tr.value AS amount_raw,
           CAST(tr.value AS DOUBLE) / 1e18 AS amount, np.price AS price_usd
    FROM traces tr
    JOIN txs tx ON tx.blockchain = tr.blockchain AND tx.block_number = tr.block_number AND tx.hash = tr.tx_hash
    LEFT JOIN native np ON np.minute = date_trunc('minute', tr.block_time)
    WHERE tr.success AND tr.value > 0
      AND (tr.call_type IS NULL OR tr.call_type NOT IN ('delegatecall', 'callcode', 'staticcall'))
), ev AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM token_transfers),
k AS (
    SELECT e.blockchain, e.evt_block_time, e.evt_block_number, e.evt_tx_hash, e.evt_index,
           CAST(NULL AS VARCHAR), 'erc20', tx.from_address, tx.to_address, tx.tx_index, e.from_address,
           e.to_address, e.contract_address, r.symbol, e.value,
           CAST(e.value AS DOUBLE) / power(10, r.decimals), p.price
    FROM ev e
    JOIN txs tx ON tx.blockchain = e.blockchain AND tx.block_number = e.evt_block_number AND tx.hash = e.evt_tx_hash
    LEFT JOIN registry r ON r.blockchain = e.blockchain AND r.contract_address = e.contract_address
    LEFT JOIN prices p ON p.blockchain = e.blockchain AND p.contract_address = e.contract_address
                      AND p.minute = date_trunc('minute', e.evt_block_time)
), u AS (SELECT * FROM n UNION ALL SELECT * FROM k)
SELECT blockchain, CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS block_month,
       CAST(timezone('UTC', block_time) AS DATE) AS block_date, block_time, block_number, tx_hash, evt_index,
       trace_address, token_standard, tx_from, tx_to, tx_index, from_address, to_address, contract_address, symbol,
       amount_raw, amount, price_usd,
       CASE WHEN amount * price_usd < 25000000000 THEN amount * price_usd END AS amount_usd
FROM u
