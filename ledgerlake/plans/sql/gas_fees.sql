-- Fee of every transaction in raw, native and USD units, with its base, priority and L1 parts.
WITH b AS (SELECT DISTINCT ON (blockchain, number) blockchain, number, base_fee_per_gas FROM blocks),
native AS (SELECT minute, avg(DISTINCT price) AS price FROM minute_prices
           WHERE blockchain IS NULL AND contract_address IS NULL AND symbol = 'NAT' GROUP BY minute),
t AS (
    SELECT x.*, b.base_fee_per_gas,
           CAST(CAST(x.gas_price AS HUGEINT) * x.gas_used AS DECIMAL(38, 0)) AS execution,
           CAST(coalesce(x.l1_fee, 0) AS DECIMAL(38, 0)) AS l1,
           x.priority_fee_per_gas IS NULL OR x.priority_fee_per_gas < 0 AS legacy
    FROM txs x LEFT JOIN b ON b.blockchain = x.blockchain AND b.number = x.block_number
), f AS (
    SELECT t.*, CAST(CASE WHEN blockchain = 'base' THEN execution + l1 ELSE execution END AS DECIMAL(38, 0)) AS tx_fee_raw,
           CAST(CAST(base_fee_per_gas AS HUGEINT) * gas_used AS DECIMAL(38, 0)) AS base_part,
           CAST(CAST(priority_fee_per_gas AS HUGEINT) * gas_used AS DECIMAL(38, 0)) AS priority_part
    FROM t
)
SELECT f.blockchain, f.block_date, f.block_time, f.block_number, f.hash AS tx_hash, f.from_address AS tx_from,
       f.to_address AS tx_to, f.gas_price, f.gas_used, f.tx_fee_raw, CAST(f.tx_fee_raw AS DOUBLE) / 1e18 AS tx_fee,
       CAST(f.tx_fee_raw AS DOUBLE) / 1e18 * n.price AS tx_fee_usd,
       CASE WHEN legacy AND blockchain = 'base' THEN MAP {'base_fee': execution, 'l1_fee': l1}
            WHEN legacy THEN MAP {'base_fee': execution}
            WHEN blockchain = 'base' THEN MAP {'base_fee': base_part, 'priority_fee': priority_part, 'l1_fee': l1}
            ELSE MAP {'base_fee': base_part, 'priority_fee': priority_part} END AS tx_fee_breakdown_raw
FROM f LEFT JOIN native n ON n.minute = date_trunc('minute', f.block_time)
