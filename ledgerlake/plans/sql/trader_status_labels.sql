-- 30-day USD volume class per sender at 2024-03-11, and former heavy traders.
WITH t AS (SELECT blockchain, tx_from AS address, block_time, amount_usd FROM ({{dex_trades}}) x),
active AS (
    SELECT blockchain, address, sum(amount_usd) AS v FROM t
    WHERE block_time > TIMESTAMPTZ '2024-03-11 00:00:00+00' - INTERVAL 30 DAY
    GROUP BY ALL HAVING sum(amount_usd) > 10000
), months AS (
    SELECT blockchain, address, max(mv) AS best FROM (
        SELECT blockchain, address, date_trunc('month', block_time) AS m, sum(amount_usd) AS mv FROM t
        WHERE block_time >= TIMESTAMPTZ '2024-03-11 00:00:00+00' - INTERVAL 1 YEAR
          AND block_time < TIMESTAMPTZ '2024-03-11 00:00:00+00' - INTERVAL 30 DAY
        GROUP BY ALL) g GROUP BY ALL
), former AS (
    SELECT m.* FROM months m
    WHERE m.best > 10000
      AND EXISTS (SELECT 1 FROM t WHERE t.blockchain = m.blockchain AND t.address = m.address
                  AND t.block_time > TIMESTAMPTZ '2024-03-11 00:00:00+00' - INTERVAL 3 MONTH)
      AND NOT EXISTS (SELECT 1 FROM active a WHERE a.blockchain = m.blockchain AND a.address = m.address)
)
SELECT blockchain, address, CASE WHEN v < 100000 THEN 'Turtle trader' WHEN v < 500000 THEN 'Shark trader'
                                 ELSE 'Whale trader' END AS name,
       'dex' AS category, 'trader_kyt' AS model_name, 'usage' AS label_type
FROM active
UNION ALL
SELECT blockchain, address, CASE WHEN best < 100000 THEN 'Former Turtle trader' WHEN best < 500000 THEN 'Former Shark trader'
                                 ELSE 'Former Whale trader' END,
       'dex', 'trader_kyt', 'usage'
FROM former
