-- Token metadata rows that break a column rule, once per rule.
WITH t AS (SELECT DISTINCT * FROM erc20_tokens),
r AS (
    SELECT blockchain, contract_address, source, updated_at, 'symbol_null' AS rule FROM t WHERE symbol IS NULL
    UNION ALL SELECT blockchain, contract_address, source, updated_at, 'symbol_whitespace' FROM t
        WHERE symbol IS NOT NULL AND symbol <> regexp_replace(symbol, '^\s+|\s+$', '', 'g')
    UNION ALL SELECT blockchain, contract_address, source, updated_at, 'decimals_null' FROM t WHERE decimals IS NULL
    UNION ALL SELECT blockchain, contract_address, source, updated_at, 'decimals_range' FROM t
        WHERE decimals < 0 OR decimals > 36
    UNION ALL SELECT blockchain, contract_address, source, updated_at, 'source_value' FROM t
        WHERE source IS NULL OR source NOT IN ('automated', 'curated')
    UNION ALL SELECT blockchain, contract_address, source, updated_at, 'address_length' FROM t
        WHERE octet_length(contract_address) <> 20
    UNION ALL SELECT blockchain, contract_address, source, updated_at, 'zero_address' FROM t
        WHERE contract_address = from_hex('0000000000000000000000000000000000000000')
)
SELECT DISTINCT * FROM r
