-- Takers with two mirror trades in one transaction, excluding pools and router addresses.
WITH t AS ({{dex_trades}}),
hits AS (
    SELECT DISTINCT a.blockchain, a.taker AS address
    FROM t a JOIN t b ON a.blockchain = b.blockchain AND a.tx_hash = b.tx_hash AND a.taker = b.taker
     AND a.evt_index <> b.evt_index AND a.token_sold_address = b.token_bought_address
     AND a.token_bought_address = b.token_sold_address
)
SELECT h.blockchain, h.address, 'DEX arbitrage trader' AS name, 'dex' AS category,
       'arbitrage_traders' AS model_name, 'persona' AS label_type
FROM hits h
WHERE NOT EXISTS (SELECT 1 FROM pools p WHERE p.blockchain = h.blockchain AND p.pool = h.address)
  AND NOT EXISTS (SELECT 1 FROM t r WHERE r.blockchain = h.blockchain AND r.tx_to = h.address)
