-- Per pool and day: trades, distinct senders, USD volume and share of the chain's daily volume.
WITH d AS (
    SELECT blockchain, project_contract_address, block_date, min(project) AS project, min(version) AS version,
           count(*) AS trades, count(DISTINCT tx_from) AS distinct_traders, coalesce(sum(amount_usd), 0) AS volume_usd
    FROM ({{dex_trades}}) t GROUP BY blockchain, project_contract_address, block_date
)
SELECT *, CASE WHEN sum(volume_usd) OVER (PARTITION BY blockchain, block_date) <> 0
               THEN volume_usd / sum(volume_usd) OVER (PARTITION BY blockchain, block_date) END AS volume_share
FROM d
