-- Every priced transfer split into a negative leg for the sender and a positive leg for the receiver.
WITH e AS ({{token_transfers_enriched}})
SELECT blockchain, block_time, tx_hash, evt_index, trace_address, 'out' AS leg, token_standard, contract_address,
       from_address AS wallet_address, -amount_raw AS amount_raw FROM e
UNION ALL
SELECT blockchain, block_time, tx_hash, evt_index, trace_address, 'in', token_standard, contract_address, to_address, amount_raw
FROM e
