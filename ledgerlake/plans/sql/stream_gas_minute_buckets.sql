-- One-minute buckets per chain: transactions, failures, gas used and mean gas price in gwei.
SELECT blockchain, date_trunc('minute', block_time) AS minute, count(*) AS tx_count,
       count(*) FILTER (WHERE NOT success) AS failed_count, sum(gas_used) AS gas_used_total,
       avg(CAST(gas_price AS DOUBLE) / 1e9) AS avg_gas_price_gwei
FROM txs GROUP BY ALL
