-- Daily trades, priced trades and USD volume per chain and token pair.
SELECT blockchain, block_date, token_pair, count(*) AS trades, count(amount_usd) AS priced_trades,
       sum(amount_usd) AS volume_usd
FROM ({{dex_trades}}) t
WHERE token_pair IS NOT NULL
GROUP BY blockchain, block_date, token_pair
