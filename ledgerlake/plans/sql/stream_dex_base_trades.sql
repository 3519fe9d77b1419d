-- The streamed base-trade table drained equals the batch base trades.
SELECT blockchain, tx_hash, evt_index, block_time, token_bought_address, token_sold_address,
       token_bought_amount_raw, token_sold_amount_raw
FROM ({{dex_base_trades}}) b
