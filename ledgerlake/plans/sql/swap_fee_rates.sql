-- Each swap with the last fee set for its pool strictly before it.
WITH swaps AS (
    SELECT DISTINCT blockchain, evt_tx_hash AS tx_hash, evt_index, contract_address AS pool, evt_block_time AS block_time, evt_block_number AS block_number
    FROM (SELECT * FROM pair_swaps UNION ALL BY NAME SELECT * FROM pool_swaps)
), settings AS (
    SELECT blockchain, pool, evt_block_number AS b, evt_index AS i, fee FROM pools WHERE fee IS NOT NULL
    UNION ALL
    SELECT blockchain, contract_address, evt_block_number, evt_index, fee FROM protocol_events WHERE event_name = 'FeeChanged' AND fee IS NOT NULL
)
SELECT s.*, (SELECT max_by(f.fee, (f.b, f.i, f.fee)) FROM settings f
             WHERE f.blockchain = s.blockchain AND f.pool = s.pool AND (f.b, f.i) < (s.block_number, s.evt_index)) AS fee_rate
FROM swaps s
