-- Mint count and USD spend per minter and collection.
SELECT blockchain, nft_contract_address, minter, CAST(sum(amount) AS DECIMAL(38, 0)) AS mints,
       coalesce(sum(amount_usd), 0) AS spent_usd, min(block_time) AS first_mint_time, max(block_time) AS last_mint_time
FROM ({{nft_mints}}) m GROUP BY ALL
