-- Minute prices with every minute of the last hour before 2024-03-11 filled per active series.
WITH s AS (
    SELECT blockchain, contract_address, symbol, decimals, minute, avg(DISTINCT price) AS price
    FROM minute_prices GROUP BY blockchain, contract_address, symbol, decimals, minute
), recent AS (
    SELECT * FROM s WHERE minute >= TIMESTAMPTZ '2024-03-10 23:00:00+00' AND minute <= TIMESTAMPTZ '2024-03-11 00:00:00+00'
), spine AS (
    SELECT blockchain, contract_address, symbol, decimals, m.m AS minute
    FROM (SELECT blockchain, contract_address, symbol, decimals, min(minute) AS first FROM recent GROUP BY ALL) f,
         generate_series(greatest(f.first, TIMESTAMPTZ '2024-03-10 23:01:00+00'), TIMESTAMPTZ '2024-03-11 00:00:00+00',
                         INTERVAL 1 MINUTE) m(m)
), filled AS (
    SELECT sp.*, (SELECT r.price FROM recent r
                  WHERE r.blockchain IS NOT DISTINCT FROM sp.blockchain
                    AND r.contract_address IS NOT DISTINCT FROM sp.contract_address
                    AND r.symbol IS NOT DISTINCT FROM sp.symbol AND r.decimals IS NOT DISTINCT FROM sp.decimals
                    AND r.minute <= sp.minute ORDER BY r.minute DESC LIMIT 1) AS price
    FROM spine sp
)
SELECT minute, blockchain, contract_address, symbol, decimals, price FROM s WHERE minute <= TIMESTAMPTZ '2024-03-10 23:00:00+00'
UNION ALL
SELECT minute, blockchain, contract_address, symbol, decimals, price FROM filled
