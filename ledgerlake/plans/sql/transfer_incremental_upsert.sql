-- Final merged transfer table: one row per event key with its earliest arrival time.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY blockchain, evt_tx_hash, evt_index ORDER BY ingested_at) AS rn,
           min(ingested_at) OVER (PARTITION BY blockchain, evt_tx_hash, evt_index) AS first_ingested_at
    FROM token_transfers
)
SELECT contract_address, blockchain, evt_tx_hash, evt_index, evt_block_time, evt_block_number, from_address, to_address,
       value, first_ingested_at
FROM r WHERE rn = 1
