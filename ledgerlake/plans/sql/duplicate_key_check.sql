-- Event keys occurring more than once in the raw event tables, with the number of distinct full rows.
SELECT 'token_transfers' AS table_name, blockchain, evt_tx_hash, evt_index, count(*) AS occurrences,
       count(DISTINCT (contract_address, blockchain, evt_tx_hash, evt_index, evt_block_time, evt_block_number, from_address,
                       to_address, value, ingested_at)) AS distinct_rows
FROM token_transfers GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'pair_swaps', blockchain, evt_tx_hash, evt_index, count(*),
       count(DISTINCT (blockchain, contract_address, evt_tx_hash, evt_index, evt_block_time, evt_block_number, project, sender,
                       to_address, amount0_in, amount1_in, amount0_out, amount1_out, ingested_at))
FROM pair_swaps GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'pool_swaps', blockchain, evt_tx_hash, evt_index, count(*),
       count(DISTINCT (blockchain, contract_address, evt_tx_hash, evt_index, evt_block_time, evt_block_number, project, sender,
                       recipient, amount0, amount1, sqrt_price_x96, liquidity, tick, ingested_at))
FROM pool_swaps GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'nft_transfer_events', blockchain, evt_tx_hash, evt_index, count(*),
       count(DISTINCT (contract_address, blockchain, evt_tx_hash, evt_index, evt_block_time, evt_block_number, event_name,
                       operator, from_address, to_address, token_ids, amounts, ingested_at))
FROM nft_transfer_events GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'lending_events', blockchain, evt_tx_hash, evt_index, count(*),
       count(DISTINCT (evt_tx_hash, blockchain, project, version, event_name, contract_address, evt_index, evt_block_time,
                       evt_block_number, reserve, user_address, on_behalf_of, amount, premium, interest_rate_mode,
                       collateral_asset, liquidator, liquidated_collateral_amount, ingested_at))
FROM lending_events GROUP BY ALL HAVING count(*) > 1
