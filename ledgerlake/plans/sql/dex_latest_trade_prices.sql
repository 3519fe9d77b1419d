-- Price of each (chain, token) from its latest priced trade.
WITH t AS (SELECT * FROM ({{dex_trades}}) x WHERE amount_usd > 0),
s AS (
    SELECT blockchain, token_bought_address AS token_address, block_time, evt_index, 1 AS leg,
           amount_usd / token_bought_amount AS price_usd, amount_usd / CAST(token_bought_amount_raw AS DOUBLE) AS price_usd_raw
    FROM t WHERE token_bought_amount > 0
    UNION ALL
    SELECT blockchain, token_sold_address, block_time, evt_index, 0,
           amount_usd / token_sold_amount, amount_usd / CAST(token_sold_amount_raw AS DOUBLE)
    FROM t WHERE token_sold_amount > 0
), r AS (
    SELECT *, row_number() OVER (PARTITION BY blockchain, token_address ORDER BY block_time DESC, evt_index DESC, leg DESC) AS rn
    FROM s
)
SELECT blockchain, token_address, block_time, price_usd, price_usd_raw FROM r WHERE rn = 1
