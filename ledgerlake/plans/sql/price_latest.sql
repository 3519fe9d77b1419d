-- Latest minute and price per price series at or before 2024-03-11 00:00 UTC.
WITH s AS (
    SELECT blockchain, contract_address, symbol, decimals, minute, avg(DISTINCT price) AS price
    FROM minute_prices WHERE minute <= TIMESTAMPTZ '2024-03-11 00:00:00+00'
    GROUP BY blockchain, contract_address, symbol, decimals, minute
)
SELECT blockchain, contract_address, symbol, decimals, max(minute) AS minute, arg_max(price, minute) AS price
FROM s GROUP BY blockchain, contract_address, symbol, decimals
