-- Unordered wallet pairs that traded NFTs with each other, with their latest trade.
WITH t AS (
    SELECT blockchain, least(buyer, seller) AS address_a, greatest(buyer, seller) AS address_b, block_time, tx_hash
    FROM ({{nft_trades_enriched}}) e WHERE buyer <> seller
)
SELECT blockchain, address_a, address_b, count(*) AS trades, max(block_time) AS last_block_time,
       arg_max(tx_hash, (block_time, tx_hash)) AS last_tx_hash
FROM t GROUP BY ALL
