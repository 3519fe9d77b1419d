-- Positive balances carried over every day through 2024-03-10, priced at each day's midnight minute.
WITH r AS ({{wallet_daily_running_balances}}),
registry AS ({{token_registry}}),
prices AS (SELECT blockchain, contract_address, minute, avg(DISTINCT price) AS price FROM minute_prices
           WHERE blockchain IS NOT NULL AND contract_address IS NOT NULL GROUP BY ALL),
native AS (SELECT minute, avg(DISTINCT price) AS price FROM minute_prices
           WHERE blockchain IS NULL AND contract_address IS NULL AND symbol = 'NAT' GROUP BY minute),
spans AS (
    SELECT *, coalesce(lead(day) OVER (PARTITION BY blockchain, wallet_address, token_standard, contract_address
                                       ORDER BY day) - 1, DATE '2024-03-10') AS last_day
    FROM r
), days AS (
    SELECT s.blockchain, s.wallet_address, s.token_standard, s.contract_address, s.balance_raw,
           CAST(d.d AS DATE) AS day
    FROM spans s, generate_series(s.day, least(s.last_day, DATE '2024-03-10'), INTERVAL 1 DAY) d(d)
    WHERE s.balance_raw > 0 AND s.day <= DATE '2024-03-10'
)
SELECT d.blockchain, d.day, d.wallet_address, d.token_standard, d.contract_address,
       CASE WHEN d.token_standard = 'native' THEN 'NAT' ELSE r.symbol END AS symbol, d.balance_raw,
       CASE WHEN d.token_standard = 'native' THEN CAST(d.balance_raw AS DOUBLE) / 1e18
            ELSE CAST(d.balance_raw AS DOUBLE) / power(10, r.decimals) END AS balance,
       CASE WHEN d.token_standard = 'native' THEN CAST(d.balance_raw AS DOUBLE) / 1e18 * n.price
            ELSE CAST(d.balance_raw AS DOUBLE) / power(10, r.decimals) * p.price END AS balance_usd
FROM days d
LEFT JOIN registry r ON d.token_standard <> 'native' AND r.blockchain = d.blockchain AND r.contract_address = d.contract_address
LEFT JOIN prices p ON d.token_standard <> 'native' AND p.blockchain = d.blockchain AND p.contract_address = d.contract_address
                  AND p.minute = timezone('UTC', CAST(d.day AS TIMESTAMP))
LEFT JOIN native n ON d.token_standard = 'native' AND n.minute = timezone('UTC', CAST(d.day AS TIMESTAMP))
