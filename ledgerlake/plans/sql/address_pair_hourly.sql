-- Hourly sender to receiver transaction counts with first-seen and contract-receiver flags.
WITH seen AS (SELECT blockchain, from_address, date_trunc('hour', min(block_time)) AS seen_hour FROM txs GROUP BY ALL),
contracts AS (SELECT DISTINCT blockchain, address FROM traces WHERE type = 'create' AND success AND address IS NOT NULL),
p AS (
    SELECT blockchain, date_trunc('hour', block_time) AS block_hour, from_address, to_address, count(*) AS tx_count,
           count(*) FILTER (WHERE success) AS tx_success_count
    FROM txs WHERE to_address IS NOT NULL GROUP BY ALL
)
SELECT p.blockchain, p.block_hour, p.from_address, p.to_address, p.tx_count, p.tx_success_count,
       coalesce(sf.seen_hour = p.block_hour, false) AS is_new_from,
       st.seen_hour IS NULL OR st.seen_hour >= p.block_hour AS is_new_to,
       c.address IS NOT NULL AS is_contract_to
FROM p
LEFT JOIN seen sf ON sf.blockchain = p.blockchain AND sf.from_address = p.from_address
LEFT JOIN seen st ON st.blockchain = p.blockchain AND st.from_address = p.to_address
LEFT JOIN contracts c ON c.blockchain = p.blockchain AND c.address = p.to_address
