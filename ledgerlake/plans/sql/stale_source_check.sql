-- Source tables (per chain) whose newest row is more than a day older than 2024-03-11 00:00 UTC.
WITH n AS (
    SELECT 'blocks' AS table_name, blockchain, max(time) AS newest FROM blocks GROUP BY ALL
    UNION ALL SELECT 'txs', blockchain, max(block_time) FROM txs GROUP BY ALL
    UNION ALL SELECT 'traces', blockchain, max(block_time) FROM traces GROUP BY ALL
    UNION ALL SELECT 'token_transfers', blockchain, max(evt_block_time) FROM token_transfers GROUP BY ALL
    UNION ALL SELECT 'pair_swaps', blockchain, max(evt_block_time) FROM pair_swaps GROUP BY ALL
    UNION ALL SELECT 'pool_swaps', blockchain, max(evt_block_time) FROM pool_swaps GROUP BY ALL
    UNION ALL SELECT 'nft_trades', blockchain, max(block_time) FROM nft_trades GROUP BY ALL
    UNION ALL SELECT 'nft_transfer_events', blockchain, max(evt_block_time) FROM nft_transfer_events GROUP BY ALL
    UNION ALL SELECT 'lending_events', blockchain, max(evt_block_time) FROM lending_events GROUP BY ALL
    UNION ALL SELECT 'minute_prices', blockchain, max(minute) FROM minute_prices WHERE blockchain IS NOT NULL GROUP BY ALL
)
SELECT table_name, blockchain, newest,
       CAST(epoch(TIMESTAMPTZ '2024-03-11 00:00:00+00') - epoch(newest) AS BIGINT) AS age_seconds
FROM n WHERE epoch(TIMESTAMPTZ '2024-03-11 00:00:00+00') - epoch(newest) > 86400
