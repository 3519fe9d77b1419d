-- Per-block median USD price of untrusted tokens traded against a trusted token (10,000 USD minimum).
WITH t AS (SELECT DISTINCT * FROM ({{dex_trades}}) x WHERE amount_usd > 0),
registry AS ({{token_registry}}),
j AS (
    SELECT t.*, coalesce(rb.symbol IN ('USDX', 'WNAT', 'DUSD', 'WBTX'), false) AS bt,
           coalesce(rs.symbol IN ('USDX', 'WNAT', 'DUSD', 'WBTX'), false) AS st,
           rb.symbol AS bs, rb.decimals AS bd, rs.symbol AS ss, rs.decimals AS sd
    FROM t
    LEFT JOIN registry rb ON rb.blockchain = t.blockchain AND rb.contract_address = t.token_bought_address
    LEFT JOIN registry rs ON rs.blockchain = t.blockchain AND rs.contract_address = t.token_sold_address
), s AS (
    SELECT blockchain, token_bought_address AS token, block_number, block_time, bs AS symbol, bd AS decimals,
           token_bought_amount AS amount, amount_usd
    FROM j WHERE (bt OR st) AND NOT bt AND bs IS NOT NULL AND token_bought_amount > 0
    UNION ALL
    SELECT blockchain, token_sold_address, block_number, block_time, ss, sd, token_sold_amount, amount_usd
    FROM j WHERE (bt OR st) AND NOT st AND ss IS NOT NULL AND token_sold_amount > 0
), v AS (SELECT *, sum(amount_usd) OVER (PARTITION BY blockchain, token) AS vol FROM s)
SELECT blockchain, token AS contract_address, block_number, min(block_time) AS block_time, min(symbol) AS symbol,
       min(decimals) AS decimals, sum(amount) AS amount, sum(amount_usd) AS amount_usd,
       median(amount_usd / amount) AS price
FROM v WHERE vol >= 10000 GROUP BY blockchain, token, block_number
