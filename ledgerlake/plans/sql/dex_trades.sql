-- Base trades with symbols, decimal amounts, pair name and USD value (trusted legs first).
WITH base AS ({{dex_base_trades}}),
registry AS ({{token_registry}}),
prices AS (
    SELECT blockchain, contract_address, minute, avg(DISTINCT price) AS price
    FROM minute_prices WHERE blockchain IS NOT NULL AND contract_address IS NOT NULL
    GROUP BY blockchain, contract_address, minute
), j AS (
    SELECT b.*, rb.symbol AS token_bought_symbol, rs.symbol AS token_sold_symbol,
           CAST(b.token_bought_amount_raw AS DOUBLE) / power(10, rb.decimals) AS token_bought_amount,
           CAST(b.token_sold_amount_raw AS DOUBLE) / power(10, rs.decimals) AS token_sold_amount,
           coalesce(rb.symbol IN ('USDX', 'WNAT', 'DUSD', 'WBTX'), false) AS bought_trusted,
           coalesce(rs.symbol IN ('USDX', 'WNAT', 'DUSD', 'WBTX'), false) AS sold_trusted,
           pb.price AS bought_price, ps.price AS sold_price
    FROM base b
    LEFT JOIN registry rb ON rb.blockchain = b.blockchain AND rb.contract_address = b.token_bought_address
    LEFT JOIN registry rs ON rs.blockchain = b.blockchain AND rs.contract_address = b.token_sold_address
    LEFT JOIN prices pb ON pb.blockchain = b.blockchain AND pb.contract_address = b.token_bought_address
                       AND pb.minute = date_trunc('minute', b.block_time)
    LEFT JOIN prices ps ON ps.blockchain = b.blockchain AND ps.contract_address = b.token_sold_address
                       AND ps.minute = date_trunc('minute', b.block_time)
)
SELECT blockchain, project, version, block_month, block_date, block_time, block_number,
       token_bought_amount_raw, token_sold_amount_raw, token_bought_address, token_sold_address,
       coalesce(taker, tx_from) AS taker, maker, project_contract_address, tx_hash, evt_index, tx_from, tx_to,
       token_bought_symbol, token_sold_symbol,
       CASE WHEN token_bought_symbol IS NULL OR token_sold_symbol IS NULL THEN NULL
            WHEN lower(token_bought_symbol) <= lower(token_sold_symbol) THEN token_bought_symbol || '-' || token_sold_symbol
            ELSE token_sold_symbol || '-' || token_bought_symbol END AS token_pair,
       token_bought_amount, token_sold_amount,
       coalesce(CASE WHEN bought_trusted THEN token_bought_amount * bought_price END,
                CASE WHEN sold_trusted THEN token_sold_amount * sold_price END,
                token_bought_amount * bought_price, token_sold_amount * sold_price) AS amount_usd
FROM j
