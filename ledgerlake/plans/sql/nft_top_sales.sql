-- The 50 highest USD sales of every collection.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY blockchain, nft_contract_address
                                 ORDER BY price_usd DESC, block_time, tx_hash, sub_tx_trade_id) AS rank
    FROM ({{nft_trades_enriched}}) t WHERE price_usd IS NOT NULL
)
SELECT blockchain, nft_contract_address, rank, tx_hash, sub_tx_trade_id, nft_token_id, block_time, buyer, seller, price_usd
FROM r WHERE rank <= 50
