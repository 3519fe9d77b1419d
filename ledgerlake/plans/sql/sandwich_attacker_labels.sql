-- Contracts that trade both ways in one block reversing the exact amount, excluding routers.
WITH t AS (
    SELECT x.*, tx.tx_index FROM ({{dex_trades}}) x JOIN txs tx ON tx.blockchain = x.blockchain AND tx.hash = x.tx_hash
), hits AS (
    SELECT DISTINCT b.blockchain, b.tx_to AS address
    FROM t b JOIN t s ON b.blockchain = s.blockchain AND b.block_time = s.block_time AND b.tx_from = s.tx_from
     AND b.tx_to = s.tx_to AND b.project_contract_address = s.project_contract_address
     AND b.token_bought_address = s.token_sold_address AND b.token_sold_address = s.token_bought_address
     AND b.token_bought_amount_raw = s.token_sold_amount_raw AND b.tx_hash <> s.tx_hash
     AND abs(b.tx_index - s.tx_index) >= 2
), routers AS (
    SELECT blockchain, tx_to AS address FROM t GROUP BY ALL HAVING count(DISTINCT tx_from) >= 100
)
SELECT h.blockchain, h.address, 'Sandwich Attacker' AS name, 'dex' AS category, 'sandwich_attackers' AS model_name,
       'persona' AS label_type
FROM hits h WHERE h.address IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM routers r WHERE r.blockchain = h.blockchain AND r.address = h.address)
