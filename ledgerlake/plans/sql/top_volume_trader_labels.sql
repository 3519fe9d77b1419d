-- Top 1, 2 and 3 percent of takers per chain by USD volume.
WITH v AS (
    SELECT blockchain, taker, sum(amount_usd) AS volume FROM ({{dex_trades}}) t
    GROUP BY blockchain, taker HAVING sum(amount_usd) > 0
), r AS (
    SELECT *, rank() OVER (PARTITION BY blockchain ORDER BY volume DESC) AS rk,
           count(*) OVER (PARTITION BY blockchain) AS n FROM v
), p AS (
    SELECT *, CASE WHEN n = 1 THEN 0.0 ELSE (rk - 1) / (n - 1) END AS pct FROM r
)
SELECT blockchain, taker AS address,
       CASE WHEN pct <= 0.01 THEN 'Top 1% DEX trader' WHEN pct <= 0.02 THEN 'Top 2% DEX trader'
            ELSE 'Top 3% DEX trader' END AS name,
       'dex' AS category, 'top_volume_traders' AS model_name, 'usage' AS label_type
FROM p WHERE pct <= 0.03
