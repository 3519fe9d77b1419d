-- Daily mean, open, high, low and close per price series, before the day of 2024-03-11.
WITH s AS (
    SELECT blockchain, contract_address, symbol, decimals, minute, avg(DISTINCT price) AS price
    FROM minute_prices
    GROUP BY blockchain, contract_address, symbol, decimals, minute
)
SELECT CAST(timezone('UTC', minute) AS DATE) AS day, blockchain, contract_address, symbol, decimals,
       avg(price) AS price, arg_min(price, minute) AS price_open, max(price) AS price_high,
       min(price) AS price_low, arg_max(price, minute) AS price_close
FROM s
WHERE CAST(timezone('UTC', minute) AS DATE) < DATE '2024-03-11'
GROUP BY 1, blockchain, contract_address, symbol, decimals
