-- Takers active over more than one day, banded by distinct transactions per day of span.
SELECT blockchain, taker AS address,
       CASE WHEN rate >= 1 THEN 'Daily Trader' WHEN rate >= 1.0 / 7 THEN 'Weekly Trader'
            WHEN rate >= 1.0 / 30 THEN 'Monthly Trader' WHEN rate >= 1.0 / 365 THEN 'Yearly Trader'
            ELSE 'Sparse Trader' END AS name,
       'dex' AS category, 'trader_frequencies' AS model_name, 'usage' AS label_type
FROM (SELECT blockchain, taker, count(DISTINCT tx_hash) / date_diff('day', min(block_date), max(block_date)) AS rate
      FROM ({{dex_trades}}) t GROUP BY blockchain, taker
      HAVING date_diff('day', min(block_date), max(block_date)) > 0) a
