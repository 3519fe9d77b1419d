-- Marketplace fills with currency amounts, USD values, fee percentages and the real buyer or seller.
WITH t AS (SELECT DISTINCT ON (blockchain, tx_hash, sub_tx_trade_id) * FROM nft_trades),
aggs AS (SELECT DISTINCT tx_to AS agg FROM t WHERE tx_to <> project_contract_address),
registry AS ({{token_registry}}),
prices AS (SELECT blockchain, contract_address, minute, avg(DISTINCT price) AS price FROM minute_prices
           WHERE blockchain IS NOT NULL AND contract_address IS NOT NULL GROUP BY ALL),
native AS (SELECT minute, avg(DISTINCT price) AS price FROM minute_prices
           WHERE blockchain IS NULL AND contract_address IS NULL AND symbol = 'NAT' GROUP BY minute),
j AS (
    SELECT t.*, a.agg AS aggregator_address,
           t.currency_contract = from_hex('0000000000000000000000000000000000000000') AS is_native,
           r.symbol AS reg_symbol, r.decimals AS reg_decimals, p.price AS token_price, n.price AS native_price
    FROM t LEFT JOIN aggs a ON a.agg = t.tx_to
    LEFT JOIN registry r ON r.blockchain = t.blockchain AND r.contract_address = t.currency_contract
    LEFT JOIN prices p ON p.blockchain = t.blockchain AND p.contract_address = t.currency_contract
                      AND p.minute = date_trunc('minute', t.block_time)
    LEFT JOIN native n ON n.minute = date_trunc('minute', t.block_time)
), k AS (
    SELECT *, CASE WHEN is_native THEN 18 ELSE coalesce(reg_decimals, 18) END AS dec,
           CASE WHEN is_native THEN native_price ELSE token_price END AS unit
    FROM j
)
SELECT blockchain, project, version, CAST(timezone('UTC', block_time) AS DATE) AS block_date, block_time, block_number,
       tx_hash, sub_tx_trade_id, project_contract_address, trade_category, trade_type,
       CASE WHEN aggregator_address IS NOT NULL AND buyer = aggregator_address THEN tx_from ELSE buyer END AS buyer,
       CASE WHEN aggregator_address IS NOT NULL AND seller = aggregator_address THEN tx_from ELSE seller END AS seller,
       nft_contract_address, nft_token_id, token_standard, nft_amount, currency_contract,
       CASE WHEN is_native THEN 'NAT' ELSE reg_symbol END AS currency_symbol, price_raw,
       CAST(price_raw AS DOUBLE) / power(10, dec) AS price,
       CAST(price_raw AS DOUBLE) / power(10, dec) * unit AS price_usd,
       CAST(platform_fee_amount_raw AS DOUBLE) / power(10, dec) AS platform_fee_amount,
       CAST(platform_fee_amount_raw AS DOUBLE) / power(10, dec) * unit AS platform_fee_amount_usd,
       CASE WHEN price_raw = 0 THEN 0.0 ELSE 100.0 * CAST(platform_fee_amount_raw AS DOUBLE) / CAST(price_raw AS DOUBLE) END AS platform_fee_percentage,
       CAST(royalty_fee_amount_raw AS DOUBLE) / power(10, dec) AS royalty_fee_amount,
       CAST(royalty_fee_amount_raw AS DOUBLE) / power(10, dec) * unit AS royalty_fee_amount_usd,
       CASE WHEN price_raw = 0 THEN 0.0 ELSE 100.0 * CAST(royalty_fee_amount_raw AS DOUBLE) / CAST(price_raw AS DOUBLE) END AS royalty_fee_percentage,
       aggregator_address, tx_from, tx_to
FROM k
