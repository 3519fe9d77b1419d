-- Valid raw transfer rows, one per event key: earliest arrival wins, then the smallest value.
WITH v AS (
    SELECT * FROM token_transfers
    WHERE blockchain IN ('ethereum', 'base') AND octet_length(contract_address) = 20
      AND octet_length(from_address) = 20 AND octet_length(to_address) = 20 AND octet_length(evt_tx_hash) = 32
      AND evt_index >= 0 AND value >= 0
      AND contract_address IS NOT NULL AND blockchain IS NOT NULL AND evt_tx_hash IS NOT NULL AND evt_index IS NOT NULL
      AND evt_block_time IS NOT NULL AND evt_block_number IS NOT NULL AND from_address IS NOT NULL
      AND to_address IS NOT NULL AND value IS NOT NULL AND ingested_at IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY blockchain, evt_tx_hash, evt_index ORDER BY ingested_at, value) AS rn FROM v
)
SELECT contract_address, blockchain, evt_tx_hash, evt_index, evt_block_time, evt_block_number, from_address, to_address, value
FROM r WHERE rn = 1
