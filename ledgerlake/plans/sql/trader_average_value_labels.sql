-- Takers banded by mean USD trade value.
SELECT blockchain, taker AS address,
       CASE WHEN v > 50000 THEN '>$50k avg. DEX trade value' WHEN v > 10000 THEN '$10k-$50k avg. DEX trade value'
            WHEN v > 5000 THEN '$5k-$10k avg. DEX trade value' WHEN v > 2000 THEN '$2k-$5k avg. DEX trade value'
            WHEN v > 1000 THEN '$1k-$2k avg. DEX trade value' WHEN v > 400 THEN '$400-$1k avg. DEX trade value'
            ELSE '<=$400 avg. DEX trade value' END AS name,
       'dex' AS category, 'average_trade_values' AS model_name, 'usage' AS label_type
FROM (SELECT blockchain, taker, avg(amount_usd) AS v FROM ({{dex_trades}}) t GROUP BY blockchain, taker) a
