-- Consecutive hops of a transaction merged where one's output token and amount are the next one's input.
WITH b AS ({{dex_base_trades}}),
f AS (
    SELECT *, CASE WHEN token_sold_address = lag(token_bought_address) OVER w
                    AND token_sold_amount_raw = lag(token_bought_amount_raw) OVER w THEN 0 ELSE 1 END AS start
    FROM b WINDOW w AS (PARTITION BY blockchain, tx_hash ORDER BY evt_index)
), g AS (
    SELECT *, sum(start) OVER (PARTITION BY blockchain, tx_hash ORDER BY evt_index ROWS UNBOUNDED PRECEDING) AS run FROM f
)
SELECT blockchain, tx_hash, min(evt_index) AS first_evt_index, max(evt_index) AS last_evt_index,
       arg_min(block_time, evt_index) AS block_time, arg_min(tx_from, evt_index) AS tx_from,
       arg_min(token_sold_address, evt_index) AS token_sold_address,
       arg_min(token_sold_amount_raw, evt_index) AS token_sold_amount_raw,
       arg_max(token_bought_address, evt_index) AS token_bought_address,
       arg_max(token_bought_amount_raw, evt_index) AS token_bought_amount_raw, count(*) AS hops
FROM g GROUP BY blockchain, tx_hash, run
