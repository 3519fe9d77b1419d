-- Daily counts, exact amounts and USD per address, counterparty, token and direction.
WITH e AS ({{token_transfers_enriched}}),
s AS (
    SELECT blockchain, block_date, from_address AS address, to_address AS counterparty, token_standard,
           contract_address, 'out' AS direction, amount_raw, amount_usd FROM e
    UNION ALL
    SELECT blockchain, block_date, to_address, from_address, token_standard, contract_address, 'in', amount_raw, amount_usd FROM e
)
SELECT blockchain, block_date, address, counterparty, token_standard, contract_address, direction, count(*) AS transfers,
       CASE WHEN abs(sum(CAST(amount_raw AS HUGEINT))) < CAST('100000000000000000000000000000000000000' AS HUGEINT)
            THEN CAST(sum(CAST(amount_raw AS HUGEINT)) AS DECIMAL(38, 0)) END AS amount_raw,
       sum(amount_usd) AS amount_usd
FROM s GROUP BY ALL
