-- Each sender's first transaction by (block_number, tx_index).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY blockchain, from_address ORDER BY block_number, tx_index) AS rn
    FROM txs
)
SELECT blockchain, from_address AS address, to_address AS first_activity_to, block_time AS first_block_time,
       block_number AS first_block_number, hash AS first_tx_hash,
       CASE WHEN octet_length(data) = 0 AND gas_used = 21000 AND value > 0 THEN 'NAT_transfer'
            ELSE '0x' || lower(substr(hex(data), 1, 8)) END AS first_function,
       CAST(value AS DOUBLE) / 1e18 AS first_native_transferred
FROM ranked WHERE rn = 1
