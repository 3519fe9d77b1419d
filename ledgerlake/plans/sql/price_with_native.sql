-- Distinct minute prices with native rows re-keyed to each chain's zero address.
WITH d AS (SELECT DISTINCT * FROM minute_prices)
SELECT minute, blockchain, contract_address, symbol, decimals, price FROM d WHERE blockchain IS NOT NULL
UNION ALL
SELECT d.minute, c.chain, from_hex('0000000000000000000000000000000000000000'), d.symbol, d.decimals, d.price
FROM d, (VALUES ('ethereum'), ('base')) c(chain)
WHERE d.blockchain IS NULL AND d.contract_address IS NULL AND d.symbol = 'NAT'
