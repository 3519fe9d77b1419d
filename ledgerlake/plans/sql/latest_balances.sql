-- Current token balances, leaving out tokens with an impossibly negative balance at any recency.
WITH r AS (SELECT * FROM ({{wallet_daily_running_balances}}) x WHERE token_standard = 'erc20'),
registry AS ({{token_registry}}),
a AS (
    SELECT r.*, g.symbol, CAST(r.balance_raw AS DOUBLE) / power(10, g.decimals) AS amount
    FROM r LEFT JOIN registry g ON g.blockchain = r.blockchain AND g.contract_address = r.contract_address
), bad AS (SELECT DISTINCT blockchain, contract_address FROM a WHERE round(amount / 1e18, 6) < -0.001),
prices AS (SELECT blockchain, contract_address, avg(DISTINCT price) AS price FROM minute_prices
           WHERE blockchain IS NOT NULL AND contract_address IS NOT NULL
             AND minute = TIMESTAMPTZ '2024-03-10 23:50:00+00' GROUP BY ALL)
SELECT a.blockchain, a.wallet_address, a.contract_address AS token_address, a.symbol, a.balance_raw AS amount_raw,
       a.amount, a.amount * p.price AS amount_usd, TIMESTAMPTZ '2024-03-11 00:00:00+00' AS last_updated
FROM a LEFT JOIN prices p ON p.blockchain = a.blockchain AND p.contract_address = a.contract_address
WHERE a.recency_index = 1
  AND NOT EXISTS (SELECT 1 FROM bad WHERE bad.blockchain = a.blockchain AND bad.contract_address = a.contract_address)
