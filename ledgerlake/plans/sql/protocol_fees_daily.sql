-- Swap, marketplace and flash-loan fees per protocol and day in USD.
WITH changes AS (SELECT blockchain, contract_address AS pool, evt_block_number AS b, evt_index AS i, fee
                 FROM protocol_events WHERE event_name = 'FeeChanged' AND fee IS NOT NULL),
created AS (SELECT blockchain, pool, max(fee) AS fee FROM pools GROUP BY ALL),
swaps AS (
    SELECT t.blockchain, t.project, t.block_time, t.amount_usd, coalesce(
               (SELECT max_by(f.fee, (f.b, f.i, f.fee)) FROM changes f WHERE f.blockchain = t.blockchain AND f.pool = t.project_contract_address
                  AND (f.b, f.i) < (t.block_number, t.evt_index)), c.fee, 3000) AS rate
    FROM ({{dex_trades}}) t LEFT JOIN created c ON c.blockchain = t.blockchain AND c.pool = t.project_contract_address
), paid AS (
    SELECT blockchain, project, 'swap' AS fee_type, block_time, amount_usd AS volume, amount_usd * rate / 1e6 AS fee FROM swaps
    UNION ALL
    SELECT blockchain, project, 'marketplace', block_time, price_usd, platform_fee_amount_usd FROM ({{nft_trades_enriched}})
    UNION ALL
    SELECT blockchain, project, 'flashloan', block_time, amount_usd, fee * amount_usd / amount FROM ({{flashloans}})
)
SELECT blockchain, project, fee_type, CAST(timezone('UTC', block_time) AS DATE) AS day, count(*) AS payments,
       count(*) FILTER (WHERE fee IS NULL) AS unpriced, coalesce(sum(volume), 0) AS volume_usd, coalesce(sum(fee), 0) AS fees_usd
FROM paid GROUP BY ALL
