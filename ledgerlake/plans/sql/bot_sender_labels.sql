-- Transaction senders whose weekly and hourly rates look automated.
WITH hourly AS (SELECT blockchain, from_address, date_trunc('hour', block_time) AS hour, count(*) AS c FROM txs GROUP BY ALL),
weekly AS (
    SELECT blockchain, from_address, date_trunc('week', hour) AS week, sum(c) AS wk_txs, max(c) AS max_hr,
           count(*) / 168.0 AS active
    FROM hourly GROUP BY ALL
), span AS (
    SELECT blockchain, from_address, (epoch(max(block_time)) - epoch(min(block_time))) / 3600.0 AS span_h,
           count(*) AS total
    FROM txs GROUP BY ALL
), bots AS (SELECT blockchain, address FROM ({{bot_contract_labels}}) b),
to_bot AS (
    SELECT t.blockchain, t.from_address, count(*) AS bot_txs FROM txs t
    JOIN bots b ON b.blockchain = t.blockchain AND b.address = t.to_address GROUP BY ALL
), per AS (
    SELECT w.blockchain, w.from_address, max(wk_txs) AS max_wk, max(max_hr) AS max_hr, avg(wk_txs) AS mean_wk,
           count(*) AS weeks, avg(active) AS mean_active, max(active) AS max_active
    FROM weekly w GROUP BY ALL
)
SELECT p.blockchain, p.from_address AS address, 'likely bot addresses' AS name, 'likely bots' AS category,
       'likely_bot_addresses' AS model_name, 'persona' AS label_type
FROM per p JOIN span s USING (blockchain, from_address) LEFT JOIN to_bot b USING (blockchain, from_address)
WHERE (p.max_wk >= 2000 AND p.max_hr >= 100) OR (p.max_wk >= 4000 AND p.max_hr >= 50) OR p.mean_wk >= 1000
   OR ((s.span_h = 0 OR p.weeks / s.span_h >= 25) AND s.total >= 100)
   OR p.mean_active > 0.5 OR p.max_active > 0.95 OR coalesce(b.bot_txs, 0) > s.total / 2
