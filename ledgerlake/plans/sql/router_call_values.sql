-- USD value of each router call, from the transfers made below it in the call tree.
WITH moves AS ({{transfers_from_calls}}),
registry AS ({{token_registry}}),
token_prices AS (
    SELECT blockchain, contract_address, minute, avg(DISTINCT price) AS price FROM minute_prices
    WHERE blockchain IS NOT NULL AND contract_address IS NOT NULL GROUP BY ALL
), native AS (
    SELECT minute, avg(DISTINCT price) AS price FROM minute_prices
    WHERE blockchain IS NULL AND contract_address IS NULL AND symbol = 'NAT' GROUP BY ALL
), calls AS (
    SELECT blockchain, tx_hash, trace_address, block_time, from_address AS call_from, to_address AS call_to
    FROM traces WHERE success AND call_type = 'call' AND substr(hex(input), 1, 8) = '5AE401DC'
), created AS (
    SELECT DISTINCT blockchain, address FROM traces WHERE success AND type = 'create' AND address IS NOT NULL
), owned AS (
    SELECT m.*, c.trace_address AS call, c.call_from
    FROM moves m JOIN calls c ON c.blockchain = m.blockchain AND c.tx_hash = m.tx_hash
     AND (c.trace_address = '' OR c.trace_address = m.trace_address OR starts_with(m.trace_address, c.trace_address || ','))
    QUALIFY row_number() OVER (PARTITION BY m.blockchain, m.tx_hash, m.trace_address ORDER BY length(c.trace_address) DESC) = 1
), valued AS (
    SELECT o.*, CASE WHEN call_kind = 'native' THEN CAST(amount_raw AS DOUBLE) / 1e18 * n.price
                     ELSE CAST(amount_raw AS DOUBLE) / power(10, r.decimals) * p.price END AS usd,
           call_kind = 'native' OR coalesce(r.symbol IN ('USDX', 'WNAT', 'DUSD', 'WBTX'), false) AS trusted,
           NOT EXISTS (FROM created k WHERE k.blockchain = o.blockchain AND k.address = o.transfer_from)
             OR NOT EXISTS (FROM created k WHERE k.blockchain = o.blockchain AND k.address = o.transfer_to) AS outside,
           coalesce(transfer_from = call_from, false) OR coalesce(transfer_to = call_from, false) AS caller
    FROM owned o
    LEFT JOIN registry r ON r.blockchain = o.blockchain AND r.contract_address = o.token_address
    LEFT JOIN token_prices p ON p.blockchain = o.blockchain AND p.contract_address = o.token_address AND p.minute = date_trunc('minute', o.block_time)
    LEFT JOIN native n ON n.minute = date_trunc('minute', o.block_time)
), best AS (
    SELECT blockchain, tx_hash, call, count(*) AS transfers,
           max(usd) FILTER (WHERE outside) AS u, max(usd) FILTER (WHERE caller) AS c, max(usd) AS a,
           max(usd) FILTER (WHERE outside AND trusted) AS ut, max(usd) FILTER (WHERE caller AND trusted) AS ct,
           max(usd) FILTER (WHERE trusted) AS at
    FROM valued GROUP BY ALL
)
SELECT c.*, coalesce(b.transfers, 0) AS transfers,
       CASE WHEN ut IS NOT NULL AND ct IS NOT NULL THEN greatest(ut, ct) WHEN u IS NOT NULL AND b.c IS NOT NULL THEN greatest(u, b.c)
            ELSE coalesce(ut, ct, u, b.c, b.at, a) END AS amount_usd
FROM calls c LEFT JOIN best b ON b.blockchain = c.blockchain AND b.tx_hash = c.tx_hash AND b.call = c.trace_address
