-- One row per transfer event (repeated deliveries once).
SELECT DISTINCT contract_address, blockchain, evt_tx_hash, evt_index, evt_block_time, evt_block_number, from_address,
       to_address, value
FROM token_transfers
