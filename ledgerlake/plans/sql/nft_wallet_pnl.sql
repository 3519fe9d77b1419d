-- Spent, received and net USD per wallet and collection, self-trades ignored.
WITH t AS (SELECT * FROM ({{nft_trades_enriched}}) e WHERE buyer <> seller),
s AS (
    SELECT blockchain, buyer AS wallet, nft_contract_address, price_usd AS spent, CAST(NULL AS DOUBLE) AS received FROM t
    UNION ALL
    SELECT blockchain, seller, nft_contract_address, NULL, price_usd FROM t
)
SELECT blockchain, wallet, nft_contract_address, coalesce(sum(spent), 0) AS spent_usd,
       coalesce(sum(received), 0) AS received_usd, coalesce(sum(received), 0) - coalesce(sum(spent), 0) AS net_usd,
       count(*) AS trades
FROM s GROUP BY ALL
