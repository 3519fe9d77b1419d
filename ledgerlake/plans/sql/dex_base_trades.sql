-- Deduplicated base trades from pair and pool swap events with a consistent pool and a known transaction.
WITH pools_ok AS (
    SELECT blockchain, pool, min(token0) AS token0, min(token1) AS token1, min(version) AS version
    FROM pools GROUP BY blockchain, pool
    HAVING count(DISTINCT (token0, token1)) = 1
), pair AS (
    SELECT DISTINCT blockchain, contract_address, evt_tx_hash, evt_index, evt_block_time, evt_block_number,
           project, to_address, amount0_in, amount1_in, amount0_out, amount1_out
    FROM pair_swaps
), pool AS (
    SELECT DISTINCT blockchain, contract_address, evt_tx_hash, evt_index, evt_block_time, evt_block_number,
           project, recipient, amount0, amount1
    FROM pool_swaps
), legs AS (
    SELECT p.blockchain, p.project, o.version, p.evt_block_time, p.evt_block_number,
           CASE WHEN p.amount0_out = 0 THEN p.amount1_out ELSE p.amount0_out END AS bought_amount,
           CASE WHEN p.amount0_in = 0 OR p.amount1_out = 0 THEN p.amount1_in ELSE p.amount0_in END AS sold_amount,
           CASE WHEN p.amount0_out = 0 THEN o.token1 ELSE o.token0 END AS bought,
           CASE WHEN p.amount0_in = 0 OR p.amount1_out = 0 THEN o.token1 ELSE o.token0 END AS sold,
           p.to_address AS taker, p.contract_address AS maker, p.contract_address AS pool_address,
           p.evt_tx_hash, p.evt_index
    FROM pair p JOIN pools_ok o ON o.blockchain = p.blockchain AND o.pool = p.contract_address
    UNION ALL
    SELECT p.blockchain, p.project, o.version, p.evt_block_time, p.evt_block_number,
           CASE WHEN p.amount0 < 0 THEN abs(p.amount0) ELSE abs(p.amount1) END,
           CASE WHEN p.amount0 < 0 THEN abs(p.amount1) ELSE abs(p.amount0) END,
           CASE WHEN p.amount0 < 0 THEN o.token0 ELSE o.token1 END,
           CASE WHEN p.amount0 < 0 THEN o.token1 ELSE o.token0 END,
           p.recipient, CAST(NULL AS BLOB), p.contract_address, p.evt_tx_hash, p.evt_index
    FROM pool p JOIN pools_ok o ON o.blockchain = p.blockchain AND o.pool = p.contract_address
)
SELECT l.blockchain, l.project, l.version,
       CAST(date_trunc('month', timezone('UTC', l.evt_block_time)) AS DATE) AS block_month,
       CAST(timezone('UTC', l.evt_block_time) AS DATE) AS block_date,
       l.evt_block_time AS block_time, l.evt_block_number AS block_number,
       l.bought_amount AS token_bought_amount_raw, l.sold_amount AS token_sold_amount_raw,
       l.bought AS token_bought_address, l.sold AS token_sold_address, l.taker, l.maker,
       l.pool_address AS project_contract_address, l.evt_tx_hash AS tx_hash, l.evt_index,
       t.from_address AS tx_from, t.to_address AS tx_to
FROM legs l JOIN txs t ON t.blockchain = l.blockchain AND t.hash = l.evt_tx_hash
