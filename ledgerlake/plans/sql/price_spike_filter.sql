-- Price points within a factor of 10,000 of the previous point of their series.
WITH s AS (
    SELECT blockchain, contract_address, symbol, decimals, minute, avg(DISTINCT price) AS price
    FROM minute_prices GROUP BY blockchain, contract_address, symbol, decimals, minute
), p AS (
    SELECT *, lag(price) OVER (PARTITION BY blockchain, contract_address, symbol, decimals ORDER BY minute) AS prev FROM s
)
SELECT minute, blockchain, contract_address, symbol, decimals, price FROM p
WHERE prev IS NOT NULL AND price > prev / 1e4 AND price < prev * 1e4
