-- Takers labelled with the number of distinct exchange projects they traded on.
SELECT blockchain, taker AS address, 'Number of DEXs traded on: ' || CAST(count(DISTINCT project) AS VARCHAR) AS name,
       'dex' AS category, 'trader_dex_diversity' AS model_name, 'usage' AS label_type
FROM ({{dex_trades}}) t GROUP BY blockchain, taker
