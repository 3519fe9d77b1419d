-- Takers banded by days between their first and last trade day.
SELECT blockchain, taker AS address,
       CASE WHEN age > 1825 THEN '5 years old DEX trader' WHEN age > 1460 THEN '4 years old DEX trader'
            WHEN age > 1095 THEN '3 years old DEX trader' WHEN age > 730 THEN '2 years old DEX trader'
            WHEN age > 365 THEN '1 year old DEX trader' WHEN age > 91 THEN '3 months old DEX trader'
            WHEN age > 30 THEN '1 month old DEX trader' WHEN age > 7 THEN '1 week old DEX trader'
            ELSE 'less than 1 week old DEX trader' END AS name,
       'dex' AS category, 'trader_age' AS model_name, 'usage' AS label_type
FROM (SELECT blockchain, taker, date_diff('day', min(block_date), max(block_date)) AS age
      FROM ({{dex_trades}}) t GROUP BY blockchain, taker) a
