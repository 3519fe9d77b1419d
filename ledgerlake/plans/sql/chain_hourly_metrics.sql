-- Hourly transactions, success rate, throughput, mean block interval, new senders and new contracts.
WITH b AS (SELECT DISTINCT ON (blockchain, number) blockchain, number, time FROM blocks),
iv AS (
    SELECT blockchain, date_trunc('hour', time) AS block_hour,
           epoch(time) - epoch(lag(time) OVER (PARTITION BY blockchain ORDER BY time, number)) AS secs
    FROM b
), hours AS (SELECT blockchain, block_hour, avg(secs) AS avg_block_time_seconds FROM iv GROUP BY ALL),
tx AS (SELECT blockchain, date_trunc('hour', block_time) AS block_hour, count(*) AS tx_count,
              count(*) FILTER (WHERE success) AS tx_success_count FROM txs GROUP BY ALL),
seen AS (SELECT blockchain, from_address, min(block_time) AS first_seen FROM txs GROUP BY ALL),
na AS (SELECT blockchain, date_trunc('hour', first_seen) AS block_hour, count(*) AS new_addresses FROM seen GROUP BY ALL),
nc AS (SELECT blockchain, date_trunc('hour', block_time) AS block_hour, count(DISTINCT address) AS new_contracts
       FROM traces WHERE type = 'create' AND success AND address IS NOT NULL GROUP BY ALL)
SELECT h.blockchain, h.block_hour, tx.tx_count, tx.tx_success_count,
       tx.tx_success_count / tx.tx_count AS tx_success_rate, h.avg_block_time_seconds,
       tx.tx_count / 3600.0 AS tx_per_second, na.new_addresses, nc.new_contracts
FROM hours h
LEFT JOIN tx USING (blockchain, block_hour)
LEFT JOIN na USING (blockchain, block_hour)
LEFT JOIN nc USING (blockchain, block_hour)
