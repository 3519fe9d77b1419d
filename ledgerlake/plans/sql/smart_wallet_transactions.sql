-- Executions of smart-contract wallets with the native coin that each paid out below it in the call tree.
WITH m AS (SELECT * FROM (VALUES ('6A761202', 'execTransaction'), ('468721A7', 'execTransactionFromModule'),
                                 ('5229073F', 'execTransactionFromModuleReturnData')) v(selector, method)),
runs AS (
    SELECT t.blockchain, t.tx_hash, t.trace_address, t.block_time, t.from_address AS address, t.to_address AS singleton, x.from_address AS executor,
           m.method, t.gas_used AS execution_gas_used, x.gas_used AS total_gas_used, t.success
    FROM traces t JOIN m ON hex(t.input)[:8] = m.selector JOIN txs x ON x.blockchain = t.blockchain AND x.hash = t.tx_hash
    WHERE t.call_type = 'delegatecall'
)
SELECT r.*, count(p.value) AS payouts, coalesce(sum(p.value), 0) AS paid_raw
FROM runs r LEFT JOIN traces p ON p.blockchain = r.blockchain AND p.tx_hash = r.tx_hash AND p.from_address = r.address
     AND p.call_type = 'call' AND p.success AND p.value > 0
     AND CASE WHEN r.trace_address = '' THEN p.trace_address <> '' ELSE starts_with(p.trace_address, r.trace_address || ',') END
GROUP BY ALL
